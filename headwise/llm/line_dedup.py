"""Lines that repeat across a corpus, exactly or within a few edits.

A line within k edits of another keeps at least one of k + 1 segments intact.
So every distinct line is indexed by its segments, and every line looks for
lines up to k characters shorter by those of its substrings that can match a
segment, given both lengths.  Pairs that meet so and hold nearly the same letters are
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm.graph import components
from headwise.llm.numbering import real_ids, small_ids
from headwise.session import materialize
from headwise.sources.tables import table_path

#: Edits between two lines that still count as one.
EDITS = 2
#: Fewest characters of a line for which edits are allowed; shorter lines match exactly.
LEAST_LENGTH = 30
#: Letters whose counts rule out pairs before their texts are compared.
LETTERS = "etaoinsrhldcumgp"
#: Lines of one text that a line's position can tell apart.
LINES = 1 << 24


def corpus_lines(docs: DataFrame) -> DataFrame:
    """``place``, which orders lines by document and line, and ``text``, trimmed.

    Blank lines, null and empty texts give no rows.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.select((F.col("doc_id") * F.lit(LINES).cast("long") + F.col("line")).alias("place"),
                        F.trim("text").alias("text")).where("text != ''")


def _segments(edits: int) -> list[tuple[str, str]]:
    """SQL for start and length of each segment of a line of ``size`` characters."""
    count = edits + 1
    return [(f"({i} * size div {count})", f"({i + 1} * size div {count} - {i} * size div {count})") for i in range(count)]


def _key(size: str, segment: int, start: str, length: str) -> str:
    return f"xxhash64(int({size}), {segment}, substring(text, int({start}) + 1, int({length})))"


def _index_keys(edits: int) -> Column:
    """Keys of a line's own segments."""
    return F.expr("array(" + ", ".join(_key("size", i, start, length) for i, (start, length) in enumerate(_segments(edits))) + ")")


def _probe_keys(edits: int) -> Column:
    """Keys of the moved substrings that may equal a segment of a line 0 to ``edits`` shorter.

    Before segment i there are at most i edits, or the segments before it
    would have matched; behind it at most ``edits`` - i remain.  Lines of one
    length that share an unmoved segment meet by their own segments.  Of two
    such lines either may probe the other, so moves in one direction suffice:
    where the edges of the moved part prevent a match, a neighbouring segment
    is intact.
    """
    keys = []
    for shorter in range(edits + 1):
        size = f"(size - {shorter})"
        for i, (start, length) in enumerate(_segments(edits)):
            start, length = start.replace("size", size), length.replace("size", size)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                if shorter or shift > 0:
                    keys.append(_key(size, i, f"{start} + {shift}", length))
    return F.expr("array(" + ", ".join(keys) + ")")


def _letter_counts() -> Column:
    """Each letter's count modulo 16, packed into one long."""
    return F.expr(" | ".join(
        f"shiftleft(cast((octet_length(text) - octet_length(replace(text, '{letter}', ''))) & 15 AS BIGINT), {4 * i})"
        for i, letter in enumerate(LETTERS)))


def _counts_allow(left: str, right: str, edits: int) -> Column:
    """Whether packed counts differ by ``2 * edits`` in all at most, as an edit changes two."""
    one, other = ([f"(shiftrightunsigned({side}, {4 * i}) & 15)" for i in range(len(LETTERS))] for side in (left, right))
    return F.expr(" + ".join(f"least(({a} - {b}) & 15, ({b} - {a}) & 15)" for a, b in zip(one, other)) + f" <= {2 * edits}")


def within_edits(left: str, right: str, edits: int) -> Column:
    """Whether two strings are at most ``edits`` edits apart.

    One machine word for each number of errors holds the diagonals of the
    edit table that can be reached with as many; each character of ``right``
    moves all diagonals of the band at once.
    """
    band, mask = 2 * edits + 1, (1 << 2 * edits + 1) - 1
    equal = " | ".join(f"if(get(t.a, j + {o - edits}) = c, {1 << o}, 0)" for o in range(band))
    names = [f"s{d}" for d in range(edits + 1)]
    # the states after deleting d characters of the left string
    start = ", ".join(f"{sum(1 << edits + x for x in range(d + 1))} AS {name}" for d, name in enumerate(names))
    step, last = [], ""
    for d, name in enumerate(names):
        now = f"(s.{name} & e)"
        if d:
            now = f"({now} | s.{names[d - 1]} | shiftright(s.{names[d - 1]}, 1) | (shiftleft({last}, 1) & {mask}))"
        step.append(f"{now} AS {name}")
        last = now
    return F.expr(
        f"abs(length({left}) - length({right})) <= {edits} AND element_at(transform(array(struct("
        f"split({left}, '') AS a, split({right}, '') AS b)), t -> (shiftright(aggregate(transform(t.b, (c, j) -> {equal}), "
        f"struct({start}), (s, e) -> struct({', '.join(step)})).{names[-1]}, "
        f"{edits} + length({left}) - length({right})) & 1) = 1), 1)")


def similar_lines(lines: DataFrame, edits: int = EDITS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct lines at most ``edits`` edits apart.

    ``lines`` has a unique long ``first`` and a distinct ``text``, and may have
    their ``letters`` already counted; lines with
    fewer than ``least_length`` characters take no part.
    """
    if "letters" not in lines.columns:
        lines = lines.withColumn("letters", _letter_counts())
    long = lines.select("first", "text", "letters", F.length("text").alias("size")).where(F.col("size") >= least_length)
    index = long.select(F.col("first").alias("a"), F.col("letters").alias("letters_a"), F.explode(_index_keys(edits)).alias("key"))
    probes = long.select(F.col("first").alias("b"), F.col("letters").alias("letters_b"), F.explode(_probe_keys(edits)).alias("key"))
    other = index.withColumnsRenamed({"a": "b", "letters_a": "letters_b"})  # the same shuffle serves both sides
    near = _counts_allow("letters_a", "letters_b", edits)
    met = index.join(other, "key").where((F.col("a") < F.col("b")) & near).unionByName(
        index.join(probes, "key").where((F.col("a") != F.col("b")) & near))
    met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    met = materialize(met.distinct(), "line-pairs")
    pairs = (met.join(lines.select(F.col("first").alias("a"), F.col("text").alias("left")), "a")
             .join(lines.select(F.col("first").alias("b"), F.col("text").alias("right")), "b"))
    return pairs.where(within_edits("left", "right", edits)).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = EDITS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """The lines to remove: ``doc_id``, ``line`` from 0, and ``first_doc_id``
    and ``first_line`` of the line that stays.

    Lines count as one if they are equal after trimming spaces, or if links of
    at most ``edits`` edits join them.  The first by document and line stays.
    Null, empty and blank lines are never removed.  ``doc_id`` must be unique.
    """
    docs, numbers = small_ids(docs)
    lines = corpus_lines(docs)
    distinct = materialize(lines.groupBy("text").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
                           .withColumn("letters", _letter_counts()), "lines")
    groups = components(similar_lines(distinct, edits, least_length))
    keys = [F.xxhash64("text").alias("key1"), F.xxhash64(F.lit(1), "text").alias("key2")]
    classed = materialize(distinct.select("first", "copies", *keys).join(groups.withColumnRenamed("node", "first"), "first", "left")
                          .where("copies > 1 OR component IS NOT NULL")
                          .select("key1", "key2", F.coalesce("component", "first").alias("stays")), "line-groups")
    gone = lines.select("place", *keys).join(classed, ["key1", "key2"]).where("place != stays")
    gone = gone.select(F.shiftright("place", 24).alias("doc_id"), F.pmod("place", F.lit(LINES)).cast("int").alias("line"),
                       F.shiftright("stays", 24).alias("first_doc_id"), F.pmod("stays", F.lit(LINES)).cast("int").alias("first_line"))
    return real_ids(gone, numbers, "doc_id", "first_doc_id")


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document of a folder: lines removed and the documents that keep them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    repeated = repeated_lines(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("line", "first_doc_id", "first_line"))).alias("removed"))
    return docs.select("doc_id").join(repeated, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed.line", F.array().cast("array<int>")).alias("removed_lines"),
        F.array_distinct(F.coalesce("removed.first_doc_id", F.array().cast("array<bigint>"))).alias("kept_in"))
