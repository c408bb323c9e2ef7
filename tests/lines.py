"""Build numbered-line DataFrames from text, as a landing folder would give them."""

import datetime

UTC = datetime.timezone.utc


def lines_df(spark, files: dict[str, tuple[str, float]]):
    """``files`` maps path -> (text, mtime as seconds since the epoch)."""
    rows = []
    for path, (text, mtime) in files.items():
        stamp = datetime.datetime.fromtimestamp(mtime, UTC)
        body = text[:-1] if text.endswith("\n") else text
        for i, line in enumerate(body.split("\n")):
            rows.append((path, stamp, i, line))
    return spark.createDataFrame(rows, "path string, modified_at timestamp, line_no int, line string")
