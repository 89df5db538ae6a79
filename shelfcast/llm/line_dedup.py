"""Deduplicate runs of lines across a corpus by winnowing, using only built-in Spark functions.

A *window* is the shortest run starting at a given line that has ``min_lines`` lines or
``min_words`` words. The minimum line hash in each window is a fingerprint (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003), so every copy of a run containing a window has a fingerprint at the same
offset.

Fingerprints are at most ``min_lines`` lines apart. Each stores the hashes of its surrounding lines,
which is enough to extend a match to the next fingerprint. This avoids joining documents with each
other, so a passage with a million copies costs only a million rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.salting import salted_join
from shelfcast.scratch import materialize

_WHITE_SPACE = " \t\x0b\x0c\r"

# Rows with the same id but different text are separate documents.
_DOCUMENT_KEY = ("id", "text_hash")


def delete_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "lines_deleted",
) -> DataFrame:
    """Remove later copies of long runs of lines from the text, preserving all rows and columns.

    A window that occurred earlier, in a document with a smaller id or higher up in the same one,
    is deleted along with the matching lines around it. Nothing else is deleted, so the first
    occurrence of every line is kept. Text is split on line feeds, and lines are trimmed before
    comparison. Blank lines are ignored when matching, and deleted if the lines on both sides are.

    ``count_col`` holds the number of non-blank lines deleted and overwrites any column of that
    name. Null and empty texts, and rows with a null id, pass through unchanged. Rows with the same
    id and text are treated as one document and get the same result.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    keyed_rows = documents.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    text = F.col("row")[text_col]
    with_lines = keyed_rows.filter("id IS NOT NULL").withColumn(
        "lines", _evaluate_once(_extract_lines(text, min_words))
    )
    fingerprints = materialize(
        _compute_fingerprints(with_lines, min_lines, min_words), "fingerprints"
    )
    deletions = _collect_deleted_runs(
        _extend_matches(_match_fingerprints(fingerprints), min_lines - 1)
    )

    deduplicated_text = F.when(F.isnull("firsts"), text).otherwise(
        _remove_deleted_runs(text)
    )
    row = F.col("row").withField(f"`{text_col}`", deduplicated_text)
    row = row.withField(
        f"`{count_col}`", F.coalesce("n_deleted", F.lit(0)).cast("long")
    )
    joined = keyed_rows.join(deletions.hint("merge"), list(_DOCUMENT_KEY), "left")
    return joined.select(row.alias("row")).select("row.*")


def _extract_lines(text: Column, min_words: int) -> Column:
    """Return the original line number, hash and word count of each non-blank line.

    Word counts are capped at ``min_words``.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        n_words = F.size(F.split(line, f"[{_WHITE_SPACE}]+", min_words))
        fields = (
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            n_words.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    return F.array_compact(F.transform(trimmed, build_line_struct))


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so Spark evaluates it once per row instead of once per use."""
    return F.explode_outer(F.array(expr))


def _compute_fingerprints(
    documents: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return one row per fingerprint: its hash, position, selecting windows and context lines."""
    context_size = min_lines - 1
    lines = F.col("lines")

    def build_window(_: Column, start: Column) -> Column:
        n_words, line_hashes = F.lit(0), []
        for offset in range(min_lines):
            line = F.get(lines, start + offset)
            line_hashes.append(F.when(n_words < min_words, line["hash"]))
            n_words += F.coalesce(line["words"], F.lit(0))
        is_complete = (n_words >= min_words) | (start + min_lines <= F.size(lines))
        return F.when(is_complete, F.array(*line_hashes))

    def locate_min_hash(window: Column, start: Column) -> Column:
        position = start + F.array_position(window, F.array_min(window)) - 1
        return F.struct(position.alias("place"), F.xxhash64(window).alias("window"))

    def build_fingerprint(line: Column, position: Column) -> Column:
        covering_windows = F.array(
            *[F.get("minimums", position - offset) for offset in range(min_lines)]
        )
        selecting_windows = F.filter(
            covering_windows, lambda minimum: minimum["place"] == position
        )
        context = F.array(
            *[
                F.get(lines, position + offset)
                for offset in range(-context_size, context_size + 1)
            ]
        )
        return F.struct(
            line["hash"].alias("fingerprint"),
            position.alias("place"),
            selecting_windows["window"].alias("windows"),
            context["hash"].alias("around"),
            context["number"].alias("numbers"),
        )

    return (
        documents.withColumn(
            "minimums",
            _evaluate_once(
                F.transform(F.transform(lines, build_window), locate_min_hash)
            ),
        )
        .select(*_DOCUMENT_KEY, F.inline(F.transform(lines, build_fingerprint)))
        .filter(F.size("windows") > 0)
    )


def _match_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Match each repeat to the first occurrence with the same fingerprint and window.

    The fingerprint alone is not a sufficient join key, because a common line may first occur in a
    different context.
    """
    repeated = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        salted_join(fingerprints, repeated, ["fingerprint"]), "repeated"
    )
    candidates = candidates.withColumn("window", F.explode("windows")).drop("windows")

    join_keys = ["fingerprint", "window"]
    occurrence = F.struct(*_DOCUMENT_KEY, "place", "around")
    first_occurrences = candidates.groupBy(*join_keys).agg(
        F.min(occurrence).alias("first")
    )
    return salted_join(candidates, first_occurrences, join_keys).filter(
        occurrence > F.col("first")
    )


def _extend_matches(matches: DataFrame, context_size: int) -> DataFrame:
    """Extend each match in both directions while line hashes agree; return the covered lines."""
    covered_lines = []
    for offsets in (range(0, context_size + 1), range(-1, -context_size - 1, -1)):
        is_match = F.lit(True)
        for offset in offsets:
            is_match &= (
                F.col("around")[context_size + offset]
                == F.col("first.around")[context_size + offset]
            )
            position = F.col("place") + offset
            line_number = F.col("numbers")[context_size + offset]
            covered_lines.append(
                F.when(
                    is_match,
                    F.struct(position.alias("place"), line_number.alias("number")),
                )
            )
    return matches.select(
        *_DOCUMENT_KEY,
        F.explode(F.array_compact(F.array(*covered_lines))).alias("line"),
    )


def _collect_deleted_runs(deleted_lines: DataFrame) -> DataFrame:
    """Collect the first and last line numbers of each deleted run, per document."""
    lines = F.col("lines")

    def find_run_boundaries(direction: int) -> Column:
        def is_boundary(line: Column, index: Column) -> Column:
            return ~F.get(lines, index + direction)["place"].eqNullSafe(
                line["place"] + direction
            )

        return F.filter(lines, is_boundary)["number"]

    return (
        deleted_lines.groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
        .select(
            *_DOCUMENT_KEY,
            find_run_boundaries(-1).alias("firsts"),
            find_run_boundaries(1).alias("lasts"),
            F.size(lines).alias("n_deleted"),
        )
    )


def _remove_deleted_runs(text: Column) -> Column:
    """Rebuild ``text`` from the lines outside the deleted runs."""

    def slice_retained_lines(lines: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), F.transform("lasts", lambda last: last + 1)
        )
        ends = F.array_append("firsts", F.size(lines))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per slice.
    return F.array_join(
        F.flatten(F.transform(F.array(F.split(text, "\n")), slice_retained_lines)[0]),
        "\n",
    )
