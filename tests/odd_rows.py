"""Synthetic, deliberately malformed rows that are appended to the smallest test dataset."""

from datetime import datetime, timezone

LOADED_AT = datetime(2023, 12, 1, tzinfo=timezone.utc)


def _make_sale(
    day, store="S0000002", subgroup="Candles", price=9.5, quantity=2.0, total_sales=19.0
):
    return {
        "transaction_id": 7,
        "sale_date": day,
        "store_id": store,
        "sku": "K011320",
        "subgroup": subgroup,
        "price": price,
        "quantity": quantity,
        "total_sales": total_sales,
        "store_subgroup_date_id": f"{store}_{subgroup}_{day}",
        "loaded_at": LOADED_AT,
    }


INVALID_DATES = [
    "2023-1-5",
    " 2023-01-05",
    "2023-01-05\n",
    "2023-01-05 00:00:00",
    "2023",
    "0000-01-01",
    "2023-02-29",
]
EXPORT_LINES = [
    "a header",
    "1,2021-01-02,S1,K1,Candles,1.5,2,3e0,id",
    ",,,,,,,,",
    '"","",""," ","a ""b"", c",-.5,+2.,"3",""""',
    "9223372036854775808,2021-01-02,S1,K1,Candles,1,2,3,id",
    "1.0,2021-01-02,S1,K1,Candles,1,2,3,id",
    "1,2021-02-30,S1,K1,Candles,NaN,2,3,id",
    "1,2021-01-02,S1,K1,Candles,1e999,2,3,id",
    "1,2021-01-02,S1,K1,Candles, 1,2d,3,id",
    "1,2021-1-2,S1,K1,Candles,1,2,3,id",
    '1,2021-01-02,S1,K1,"Candles,1,2,3,id',
    "#1,2021-01-02,S1,K1,Candles,1,2,3,id",
    "1,2021-01-02,S1,back\\slash,Candles,1,2,3,id,",
    '1,2021-01-02,S1,"back\\",Candles,1,2,3,id',
    "",
]
REQUEST_IDS = [
    "__",
    "S0000002__2024-01-02",
    "_Candles_2024-01-02",
    "S0000002_Candles_2020-02-29",
    "S0000002_Candles_2024-1-2",
    "S0000002_Basketball",
    "SODD1_Candles_2024-01-02",
    "nowhere_Candles_2024-01-02",
    "S0000002_One Day_2024-01-02",
]

EDGE_CASE_ROWS = {
    "transactions": [
        *map(_make_sale, INVALID_DATES),
        {"transaction_id": 7, "loaded_at": LOADED_AT},
        _make_sale("1999-03-01"),
        _make_sale("2023-01-02", store=""),
        _make_sale("2023-01-02", store=None),
        _make_sale("2023-01-02", subgroup=""),
        _make_sale("2022-12-27", subgroup="Bath_Towels"),
        _make_sale("2023-12-27", store="SODD1", subgroup="One Day"),
        _make_sale("2022-05-05", quantity=0.0),
        _make_sale("2022-05-05", quantity=-0.0),
        _make_sale("2022-05-06", price=None, quantity=None, total_sales=None),
        _make_sale(
            "2022-05-07", subgroup="Returns", price=-3.0, quantity=-1.0, total_sales=3.0
        ),
    ],
    "stores": [
        {
            "store_id": "SODD1",
            "opendate": "13/12/2024 00:00:00",
            "closedate": "2-30-2020",
            "region": "Far",
        }
    ],
    "forecast_requests": [
        {"request_no": 10**12 + i, "store_subgroup_date_id": request_id}
        for i, request_id in enumerate(REQUEST_IDS)
    ],
    "transaction_csv": [
        {
            "line_id": -line_no,
            "file_path": "odd/a+b c.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(EXPORT_LINES, start=1)
    ],
}
