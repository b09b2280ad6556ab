"""Reference implementation of the bronze load, using Python's built-in CSV reader."""

import csv
import io
from collections import defaultdict
from itertools import zip_longest

from tillhouse.sources.feeds import FEEDS


def reference_documents(lines: list[dict]) -> dict[tuple, dict]:
    """Return the expected documents, keyed by (bronze table, source file, row number)."""
    rows_by_file = defaultdict(list)
    for line in sorted(lines, key=lambda line: line["line_number"]):
        if line["line_text"]:
            fields = next(csv.reader(io.StringIO(line["line_text"], newline="")))
            rows_by_file[line["source_file"]].append(fields)
    return {
        (feed.bronze_table, path, row_number): dict(
            zip_longest(header, fields[: len(header)])
        )
        for path, (header, *records) in rows_by_file.items()
        for feed in FEEDS.values()
        if path.startswith(f"{feed.name}/") and f"{feed.name}_export" in path
        if set(feed.required) <= set(header)
        for row_number, fields in enumerate(records, start=1)
    }
