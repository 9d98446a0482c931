import math
import re
import zlib
from collections import Counter
from statistics import mean

import pytest

from tillcast.llm import queries
from tillcast.llm.language import (
    ABSENCE_PENALTY,
    fit_language_model,
    identify_languages,
)

TRAINING_TEXTS = {
    "en": "The cat and the other cats thought nothing.",
    "de": "Die Katze und die Hunde schlafen nicht, größer",
}


def ngrams(word: str, length: int) -> list[str]:
    if not length:
        return [word]
    grams = (
        f" {word} "[start : start + length] for start in range(len(word) + 3 - length)
    )
    return [gram for gram in grams if gram != " "]


def brute_force_posterior(text: str) -> dict[str, float]:
    words = {
        lang: re.findall(r"[^\W\d]+", sample.lower())
        for lang, sample in TRAINING_TEXTS.items()
    }
    scores = dict.fromkeys(TRAINING_TEXTS, 0.0)
    for word in re.findall(r"[^\W\d]+", text.lower()):
        for length in (0, 4, 3, 2, 1):
            counts = {
                lang: Counter(
                    gram for token in words[lang] for gram in ngrams(token, length)
                )
                for lang in words
            }
            if known := [
                gram
                for gram in ngrams(word, length)
                if any(gram in freqs for freqs in counts.values())
            ]:
                unseen_prob = (
                    1
                    / ABSENCE_PENALTY
                    / max(freqs.total() for freqs in counts.values())
                )
                for lang, freqs in counts.items():
                    probs = (
                        freqs[gram] / freqs.total() or unseen_prob for gram in known
                    )
                    scores[lang] += mean(map(math.log, probs))
                break
    return {
        lang: math.exp(score) / sum(map(math.exp, scores.values()))
        for lang, score in sorted(scores.items())
    }


@pytest.fixture(scope="module")
def model(frame):
    return fit_language_model(
        frame(
            "lang string, text string",
            *TRAINING_TEXTS.items(),
            (None, "zzz"),
            ("fr", None),
        )
    )


def test_scores_match_brute_force_backoff(model, docs):
    texts = [
        "THE",
        "katzen",
        "nothingness schlaf",
        "xß",
        "xat",
        "xtx1xex",
        "日本",
        "and und the",
    ]
    for row in identify_languages(docs(*texts), model).collect():
        posterior = brute_force_posterior(texts[row.doc_id])
        assert row.lang_pred == max(posterior, key=posterior.get)
        assert row.score == pytest.approx(max(posterior.values()))


def test_texts_without_letters_are_undetermined_and_duplicates_are_preserved(
    model, docs
):
    df = docs(None, "", "12 ²?! \u0301")
    assert [row[1:] for row in identify_languages(df.union(df), model).collect()] == [
        ("und", 0.0)
    ] * 6
    assert identify_languages(docs(), model).isEmpty()


def test_empty_model_predicts_undetermined_and_oversized_model_is_rejected(
    model, docs, frame
):
    empty_model = fit_language_model(frame("lang string, text string"))
    assert identify_languages(docs("the"), empty_model).first().lang_pred == "und"
    with pytest.raises(ValueError, match="language_documents"):
        identify_languages(docs("the"), model, max_model_rows=10)


def test_training_keeps_rare_words_and_limits_only_documents_per_language(frame):
    long_text_model = fit_language_model(
        frame("lang string, text string", ("en", "the " * 1_000_000 + "once"))
    )
    assert {row.feature for row in long_text_model.filter("length = 0").collect()} == {
        "the",
        "once",
    }
    df = frame(
        "lang string, text string",
        ("de", "selten"),
        *(("en", "a" * length) for length in range(1, 401)),
    )
    vocab_sizes = Counter(
        row.lang
        for row in fit_language_model(df, language_documents=100)
        .filter("length = 0")
        .collect()
    )
    assert vocab_sizes["de"] == 1 and 70 < vocab_sizes["en"] < 130


def test_held_out_labels_do_not_leak_into_training(spark, frame, tmp_path):
    rows = [
        (i, TRAINING_TEXTS["en"], "leak" if zlib.crc32(b"%d" % i) % 4 == 2 else "zz")
        for i in range(20)
    ]
    frame("doc_id bigint, text string, lang string", *rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"zz"}


def test_held_out_accuracy(spark, corpus_dir, corpus):
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in rows
    )
    held_out = [row for row in rows if row.held_out and corpus[row.doc_id]["lang"]]
    assert 200 < len(held_out) < 300
    assert mean(row.lang_pred == corpus[row.doc_id]["lang"] for row in held_out) >= 0.98
