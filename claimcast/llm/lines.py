"""Delete runs of lines that stood earlier in the corpus, by winnowing, with SQL functions alone.

1. A *window* starts at every line and is the shortest run from there that is long enough to count.
   Its smallest line hash is selected as a fingerprint. Two copies of a run that counts share their
   windows, so they are certain to share fingerprints.
2. Positions are joined to the fingerprints that occur more than once.
3. Each match is extended both ways: back to the start of each window that selected it, and forward
   to its end and line by line beyond. An extension is compared with its own first place. A common
   line can begin many different passages; grouping by extension tells them apart without pairing
   its positions.
4. The later extensions of a document overlap into its longest repeated runs, which are deleted.

Only hashes are shuffled until the last step. Counts and first places are partial aggregates and the
lookups are salted, so a line that stands in every document fills no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    sequence,
    when,
    zeroifnull,
)

from claimcast.llm.documents import select_keyed_texts, unpack_rows, join_doc_results
from claimcast.operators.lookups import join_lookup
from claimcast.sources.workspace import materialize, release

MIN_RUN_LINES = 3
MIN_RUN_WORDS = 50


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = MIN_RUN_LINES,
    min_words: int = MIN_RUN_WORDS,
) -> DataFrame:
    """All rows and columns of ``docs``, with later repeated runs deleted from the text.

    A run counts if it has ``min_lines`` lines or ``min_words`` words; with ``min_lines=1`` every
    repeated line goes. Earlier means a smaller id, null first, or further up in the same text. The
    first copy of any line always stays. Lines are compared without their outer blanks, by 64-bit
    hashes. Blank lines neither count nor interrupt a run, and go only from inside one.

    ``removed_lines`` is added, or replaces a column of that name. Null and empty texts stay as they
    are, and a text that was all repeats becomes empty. Repeated rows are one document and get the
    same text; different texts under one id are ordered by their hash. Texts of any length are read
    whole, and an empty table gives an empty result.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("a run needs at least one line and one word")
    lines = materialize(
        _hash_lines(select_keyed_texts(docs, id_column, text_column), min_words)
    )
    positions = materialize(_winnow(lines, min_lines, min_words))
    repeated = materialize(positions.groupBy("fingerprint").count().filter("count > 1"))
    matches = join_lookup(
        positions, repeated, ["fingerprint"], "left_semi", row_id="doc"
    )
    runs = materialize(_extend_matches(matches, min_lines))
    release(lines, positions, repeated)

    places = runs.groupBy("hashes").agg(
        F.min("place").alias("first"), count("*").alias("count")
    )
    firsts = materialize(places.filter("count > 1").drop("count"))
    later = join_lookup(runs, firsts, ["hashes"], "inner", row_id="place").filter(
        "place > first"
    )
    numbers = array_distinct(flatten(collect_list(sequence("place.line", "last_line"))))
    deletions = materialize(later.groupBy("place.doc").agg(numbers.alias("deleted")))
    release(runs, firsts)
    return _remove_lines(
        join_doc_results(docs, deletions, id_column, text_column), text_column
    )


def _hash_lines(texts: DataFrame, min_words: int) -> DataFrame:
    """The ``lines`` of each document that are not blank. Words are counted up to ``min_words``."""
    lines = rf"""
        filter(
            transform(
                transform(split(text, '\n'), line -> btrim(line, ' \t\r')),
                (line, number) -> IF(line = '', NULL, struct(
                    number AS number,
                    xxhash64(line) AS hash,
                    size(split(line, '\\s+', {min_words})) AS words))),
            line -> line IS NOT NULL)"""
    return texts.select("doc", expr(lines).alias("lines"))


def _winnow(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """A row per selected line: its hash, the lines ``around`` it, and the windows among those."""
    ahead = f"transform(lines, (line, i) -> slice(lines, i + 1, {min_lines}))"
    length = f"""
        array_position(
            transform(run, (line, i) -> i + 1 = {min_lines}
                OR aggregate(slice(run.words, 1, i + 1), 0, (a, b) -> a + b) >= {min_words}),
            true)"""
    # A start too near the end of its text has an empty window, which selects no line.
    windows = f"""
        transform(
            transform({ahead}, run -> slice(run.hash, 1, int({length}))),
            (hashes, i) -> struct(
                i AS start,
                size(hashes) AS length,
                i + array_position(hashes, array_min(hashes)) - 1 AS selected))"""
    origin = f"greatest(i - {min_lines - 1}, 0)"
    positions = f"""
        filter(
            transform(windows, (own, i) -> struct(
                lines[i].hash AS fingerprint,
                {origin} AS origin,
                slice(lines, {origin} + 1, {2 * min_lines}) AS around,
                filter(slice(windows, {origin} + 1, {min_lines}), w -> w.selected = i) AS windows)),
            position -> size(position.windows) > 0)"""
    return lines.withColumn("windows", expr(windows)).select(
        "doc", inline(expr(positions))
    )


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """A row per extension of a match: its line ``hashes``, its ``place`` and its ``last_line``.

    Extensions end where they are sure to overlap the next one, so that they chain along any longer
    run.
    """
    lengths = f"sequence(w.length, least({max(min_lines, 2)}, size(around) - w.start + origin))"
    of_window = (
        f"transform({lengths}, length -> slice(around, w.start - origin + 1, length))"
    )
    extensions = f"flatten(transform(windows, w -> {of_window}))"
    return matches.select("doc", explode(expr(extensions)).alias("run")).selectExpr(
        "run.hash AS hashes",
        "struct(doc, run[0].number AS line) AS place",
        "element_at(run, -1).number AS last_line",
    )


def _remove_lines(packed: DataFrame, text_column: str) -> DataFrame:
    text = col("row")[text_column]
    split = packed.withColumn("lines", when(isnotnull("deleted"), F.split(text, "\n")))
    kept = expr(
        "transform(array_except(sequence(0, size(lines) - 1), deleted), i -> lines[i])"
    )
    rest = when(isnull("deleted"), text).otherwise(array_join(kept, "\n"))
    removed = zeroifnull(array_size("deleted")).cast("bigint")
    return unpack_rows(split, {text_column: rest, "removed_lines": removed})
