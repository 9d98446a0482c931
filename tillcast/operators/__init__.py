"""``DataFrame -> DataFrame`` transformations. Segments are always handled as grouping keys, never looped over."""
