"""Word counts over lines of free text, timed by arrival.

Words are the exact space-separated tokens of a line (case, punctuation and
Unicode form all distinguish words).  Each function takes ``(spark, base_dir)``
with the ``text_lines`` table and returns a lazy DataFrame.

Running figures (totals, batches seen) are window functions over per-(batch,
word) counts, not over raw tokens, so the state per word is bounded by the
number of batches it occurs in, however common the word is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.split import split_fields
from ..operators.spans import count_spans, numbered_panes, step_end, top_spans, window_copies, windows_of_spans
from ..operators.windows import MICROS, seconds, sliding_aggregate, tumbling_aggregate
from ..sources.tables import tasks_for, text_lines

BATCH = 5
# Lines that a task counts the words of, and how many that follow each other stay together.
TASK_LINES, NEAR_LINES = 50_000, 256


def tokens(value: Column) -> Column:
    return split_fields(value, " ")


def words(lines: DataFrame) -> DataFrame:
    """One row per token: ``arrival_ts, word`` (plus the line's other columns dropped)."""
    return lines.select("arrival_ts", F.explode(tokens(F.col("value"))).alias("word"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    lines = text_lines(spark, base_dir)
    return lines.select(
        "line_id", "arrival_ts", F.posexplode(tokens(F.col("value"))).alias("position", "word")
    ).select("line_id", "arrival_ts", F.col("position").cast("int"), "word")


def word_counts(lines: DataFrame, size: int | str) -> DataFrame:
    """``window_end, word, n`` per tumbling window of arrival time."""
    return tumbling_aggregate(words(lines), "arrival_ts", size, ["word"], [F.count(F.lit(1)).alias("n")])


def network_word_counts(spark: SparkSession, base_dir: str, size: int | str = 1) -> DataFrame:
    """Word counts per one-second batch of every line, socket and file lines alike."""
    return word_counts(text_lines(spark, base_dir), size)


def folder_word_counts(spark: SparkSession, base_dir: str, size: int | str = 1) -> DataFrame:
    """Word counts per one-second batch of the lines that came from folder files."""
    lines = text_lines(spark, base_dir).where(F.col("file_path").isNotNull())
    return word_counts(lines, size)


def word_spans(lines: DataFrame, size: int | str, slide: int | str) -> DataFrame:
    """``word, n, first, last``: the counts of sliding windows, as spans of windows with equal counts.

    Lines are dealt to the tasks before they are cut into words, because there
    are about as many counts as words, and a task holds all its counts.
    """
    tasks = tasks_for(lines, TASK_LINES)
    dealt = lines.withColumn("near", F.floor(F.col("line_id") / NEAR_LINES)).repartition(tasks, "near")
    toks = dealt.select("near", "arrival_ts", F.explode(tokens(F.col("value"))).alias("word"))
    panes = tumbling_aggregate(toks, "arrival_ts", slide, ["near", "word"], [F.count(F.lit(1)).alias("n")])
    return count_spans(numbered_panes(panes, slide), "word", window_copies(size, slide), tasks)


def sliding_word_counts(
    spark: SparkSession, base_dir: str, size: int | str = 20, slide: int | str = 5
) -> DataFrame:
    """Word counts per sliding window (default 20 s every 5 s)."""
    return windows_of_spans(word_spans(text_lines(spark, base_dir), size, slide), slide).select("window_end", "word", "n")


def top_words_sliding(
    spark: SparkSession, base_dir: str, size: int | str = 20, slide: int | str = 5, k: int = 10
) -> DataFrame:
    """The k most frequent words per sliding window, ties by word."""
    order = F.struct((-F.col("n")).alias("n"), "word")
    top = top_spans(word_spans(text_lines(spark, base_dir), size, slide), order, k, max(1, window_copies(size, slide) // 2))
    return top.select(step_end(F.col("step"), slide).alias("window_end"), "rank", "word", "n")


def approx_distinct_words_sliding(
    spark: SparkSession, base_dir: str, size: int | str = 20, slide: int | str = 5, lg_config_k: int = 14
) -> DataFrame:
    """Exact tokens and estimated distinct words per sliding window.

    Each pane keeps a fixed-size HyperLogLog sketch; windows union the sketches
    of their panes, so no window ever holds its distinct words.  Words are
    prefixed by one character before hashing because the sketch ignores empty
    strings, and the empty word counts as a word.
    """
    toks = words(text_lines(spark, base_dir)).withColumn("_w", F.concat(F.lit("w"), "word"))
    counts = sliding_aggregate(
        toks,
        "arrival_ts",
        size,
        slide,
        [],
        [F.count(F.lit(1)).alias("tokens"), F.hll_sketch_agg("_w", lg_config_k).alias("_sketch")],
        [F.sum("tokens").alias("tokens"), F.hll_union_agg("_sketch").alias("_sketch")],
    )
    return counts.select(
        "window_end", "tokens", F.hll_sketch_estimate("_sketch").cast("double").alias("distinct_words_est")
    )


def _batch_counts(lines: DataFrame, batch: int | str) -> DataFrame:
    return word_counts(lines, batch)


def _per_word_running():
    return Window.partitionBy("word").orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_word_counts(spark: SparkSession, base_dir: str, batch: int | str = BATCH) -> DataFrame:
    """Per batch and word: the batch count and the running total since the first batch."""
    counts = _batch_counts(text_lines(spark, base_dir), batch)
    return counts.withColumn("total", F.sum("n").over(_per_word_running()))


def word_batch_presence(spark: SparkSession, base_dir: str, batch: int | str = BATCH) -> DataFrame:
    """Per batch and word: the batch count and how many batches so far held the word."""
    counts = _batch_counts(text_lines(spark, base_dir), batch)
    return counts.withColumn("batches_seen", F.count(F.lit(1)).over(_per_word_running()))


def last_batch_end_micros(spark: SparkSession, base_dir: str, batch: int | str = BATCH) -> int:
    """End of the batch holding the last arrival, in epoch microseconds; the first one's for an empty table."""
    size = seconds(batch) * MICROS
    last = text_lines(spark, base_dir).agg(F.max(F.unix_micros("arrival_ts"))).first()[0] or 0
    return last - last % size + size


def _snapshot(lines: DataFrame, batch: int | str, as_of: Column) -> DataFrame:
    counts = _batch_counts(lines.where(F.col("arrival_ts") < as_of), batch)
    return counts.groupBy("word").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("batches_seen"), F.max("window_end").alias("last_seen")
    ).withColumn("as_of", as_of)


def word_snapshot_as_of(
    spark: SparkSession, base_dir: str, as_of=None, batch: int | str = BATCH
) -> DataFrame:
    """Every word seen before ``as_of`` with its total and batches seen.

    ``as_of`` defaults to the first batch boundary after the last arrival.
    """
    if as_of is None:
        as_of = F.timestamp_micros(F.lit(last_batch_end_micros(spark, base_dir, batch)))
    elif not isinstance(as_of, Column):
        as_of = F.lit(as_of).cast("timestamp")
    return _snapshot(text_lines(spark, base_dir), batch, as_of).select("as_of", "word", "total", "batches_seen")


def word_state_snapshots(spark: SparkSession, base_dir: str, batch: int | str = BATCH) -> DataFrame:
    """The batches-seen snapshot of every word at the last batch end."""
    return word_snapshot_as_of(spark, base_dir, None, batch).select("as_of", "word", "batches_seen")


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word over all lines: occurrences and the number of lines holding it.

    Each line's tokens are sorted in place, so the first token of each run of
    equal tokens marks one line for that word; the whole report is then one
    partially aggregated pass with no per-line shuffle.
    """
    lines = text_lines(spark, base_dir).select(F.array_sort(tokens(F.col("value"))).alias("_t"))
    toks = lines.select("_t", F.posexplode("_t").alias("_p", "word"))
    first_in_line = (F.col("_p") == 0) | (F.get(F.col("_t"), F.col("_p") - 1) != F.col("word"))
    return toks.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(first_in_line).alias("lines")
    )


def word_totals_table(spark: SparkSession, base_dir: str, batch: int | str = BATCH) -> DataFrame:
    """The word-totals table as merged batch by batch: word, total, last_seen."""
    counts = _batch_counts(text_lines(spark, base_dir), batch)
    return counts.groupBy("word").agg(F.sum("n").alias("total"), F.max("window_end").alias("last_seen"))


__all__ = [
    "approx_distinct_words_sliding",
    "folder_word_counts",
    "network_word_counts",
    "running_word_counts",
    "sliding_word_counts",
    "tokenize_lines",
    "top_words_sliding",
    "word_batch_presence",
    "word_snapshot_as_of",
    "word_state_snapshots",
    "word_totals",
    "word_totals_table",
]


# --- reference SQL (DuckDB) ------------------------------------------------------------
#
# Independent statements of the jobs above over the view ``text_lines``.  The
# token rule is spelled out: strip trailing spaces, then split at every space;
# the empty line gives one empty token and a line of only spaces gives none.

TOKENS_SQL = """
WITH toks AS (
  SELECT line_id, arrival_ts, file_path, epoch_us(arrival_ts) AS _us,
    CASE WHEN value = '' THEN ['']
         WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS _t
  FROM text_lines
), words AS (
  SELECT line_id, arrival_ts, file_path, _us, unnest(_t) AS word,
         generate_subscripts(_t, 1) - 1 AS position
  FROM toks
)
"""


def _batch_end(width_s: int) -> str:
    w = width_s * 1_000_000
    return f"make_timestamp(_us - (_us % {w}) + {w}) AT TIME ZONE 'UTC'"


TOKENIZE_LINES_SQL = TOKENS_SQL + "SELECT line_id, arrival_ts, position::INTEGER AS position, word FROM words"

NETWORK_WORD_COUNTS_SQL = TOKENS_SQL + f"""
SELECT {_batch_end(1)} AS window_end, word, count(*) AS n FROM words GROUP BY ALL"""

FOLDER_WORD_COUNTS_SQL = TOKENS_SQL + f"""
SELECT {_batch_end(1)} AS window_end, word, count(*) AS n FROM words WHERE file_path IS NOT NULL GROUP BY ALL"""

_SLIDING_WORDS_SQL = TOKENS_SQL + """
, counts AS (
  SELECT make_timestamp(_us - (_us % 5000000) + 5000000 * (1 + i)) AT TIME ZONE 'UTC' AS window_end,
         word, count(*) AS n
  FROM words, range(4) r(i) GROUP BY ALL
)
"""

SLIDING_WORD_COUNTS_SQL = _SLIDING_WORDS_SQL + "SELECT window_end, word, n FROM counts"

TOP_WORDS_SLIDING_SQL = _SLIDING_WORDS_SQL + """
SELECT window_end, rank::INTEGER AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, word) AS rank FROM counts
) WHERE rank <= 10"""

_BATCH_COUNTS_SQL = TOKENS_SQL + f"""
, batches AS (SELECT {_batch_end(5)} AS window_end, word, count(*) AS n FROM words GROUP BY ALL)
"""

RUNNING_WORD_COUNTS_SQL = _BATCH_COUNTS_SQL + """
SELECT window_end, word, n, sum(n) OVER (PARTITION BY word ORDER BY window_end)::BIGINT AS total FROM batches"""

WORD_BATCH_PRESENCE_SQL = _BATCH_COUNTS_SQL + """
SELECT window_end, word, n, count(*) OVER (PARTITION BY word ORDER BY window_end) AS batches_seen FROM batches"""

_LAST_BATCH_END_SQL = (
    "(SELECT make_timestamp(max(epoch_us(arrival_ts)) - (max(epoch_us(arrival_ts)) % 5000000) + 5000000)"
    " AT TIME ZONE 'UTC' FROM text_lines)"
)

WORD_SNAPSHOT_AS_OF_SQL = _BATCH_COUNTS_SQL + f"""
SELECT {_LAST_BATCH_END_SQL} AS as_of, word, sum(n)::BIGINT AS total, count(*) AS batches_seen
FROM batches WHERE window_end <= {_LAST_BATCH_END_SQL} GROUP BY word"""

WORD_STATE_SNAPSHOTS_SQL = _BATCH_COUNTS_SQL + f"""
SELECT {_LAST_BATCH_END_SQL} AS as_of, word, count(*) AS batches_seen FROM batches GROUP BY word"""

WORD_TOTALS_SQL = TOKENS_SQL + """
SELECT word, count(*) AS n, count(DISTINCT line_id) AS lines FROM words GROUP BY word"""

WORD_TOTALS_TABLE_SQL = _BATCH_COUNTS_SQL + """
SELECT word, sum(n)::BIGINT AS total, max(window_end) AS last_seen FROM batches GROUP BY word"""
