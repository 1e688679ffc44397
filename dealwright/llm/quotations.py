"""Reconstruct conversation threads from messages that quote each other with `>`, as in mailing lists and forums.

Each message is parsed into blocks with a single quote level. A block yields passages: its full text and each
sufficiently long sentence, normalised to lower-case letters and digits to ignore line wrapping, then hashed. A quoted
passage is joined to its source, the latest earlier message that contains it unquoted. A message's parent is the source
of its shallowest resolved quote, so deeper quotes act as a fallback when a message is missing. Following the parent
pointers yields the conversations.

All steps are DataFrame operations, and none requires all rows of a passage or conversation in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwright.operators.joins import lookup_join
from dealwright.operators.ordering import with_ranks
from dealwright.sources.scratch import materialize

MIN_SENTENCE_CHARACTERS = 24
SENTENCE_TERMINATORS = ".!?。！？"
# A line such as "On Monday, Sam wrote:" that is followed, at most one blank line later, by a quote.
ATTRIBUTION_PATTERN = r"(?md)^.*wrote:[ \t]*\n(?=(?:[ \t]*\n)?[ \t]*>)"


def build_conversations(
    messages: DataFrame, min_sentence_characters: int = MIN_SENTENCE_CHARACTERS
) -> DataFrame:
    """Return one turn per message (message_id, sent_at, author, text). `sent_at` may be any orderable type.

    The output columns are conversation_id (the root message's id), position (1-based), depth (distance from the
    root), message_id, parent_id, sent_at, author, and text with quotes and attribution lines removed. Turns are
    ordered by depth and then by time, so every reply comes after its parent.

    If a message quotes several others at the same level, its parent is the one it quotes the most text from, with ties
    going to the latest. Messages are ordered by sent_at, then message_id, nulls first, and a parent must precede its
    reply. A message with no resolved quotes starts a conversation. Null text is treated as empty, long texts are not
    truncated, and exact duplicate rows are removed. Rows that differ are separate messages even if their ids are
    equal or null. Other columns are ignored, and empty input returns no rows.
    """
    sort_keys = ["sent_at", "message_id", "author", F.xxhash64("text", "passages")]
    # Assign surrogate keys that increase in sort order, and materialize the rows to keep those keys stable.
    parsed_df = materialize(
        parse_messages(messages, min_sentence_characters)
        .distinct()
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("message", F.monotonically_increasing_id())
    )
    threaded_df = (
        parsed_df.select("message")
        .join(
            _with_roots(_select_parent_messages(_resolve_quote_sources(parsed_df))),
            "message",
            "left",
        )
        .withColumns(
            {
                "root": F.coalesce("root", "message"),
                "depth": F.coalesce("depth", F.lit(0)),
            }
        )
    )
    turns_df = with_ranks(
        threaded_df, ["root", "depth", "message"], {"position": ["root"]}
    )
    for join_key, id_column in (("root", "conversation_id"), ("parent", "parent_id")):
        turns_df = lookup_join(
            turns_df,
            parsed_df.select(
                F.col("message").alias(join_key), F.col("message_id").alias(id_column)
            ),
            join_key,
        )
    return turns_df.join(parsed_df, "message").select(
        "conversation_id",
        "position",
        "depth",
        "message_id",
        "parent_id",
        "sent_at",
        "author",
        "text",
    )


def parse_messages(
    messages: DataFrame, min_sentence_characters: int = MIN_SENTENCE_CHARACTERS
) -> DataFrame:
    """Strip quotes and attribution lines from `text`, and add `passages` (level, passage, characters)."""
    text = F.regexp_replace(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\r\n?", "\n"),
        ATTRIBUTION_PATTERN,
        "",
    )
    lines = F.col("lines")
    levels = F.col("levels")
    starts = F.col("starts")

    def get_quote_level(line: Column) -> Column:
        return F.length(F.translate(F.regexp_extract(line, r"^[ \t>]*", 0), " \t", ""))

    def is_block_start(line_index: Column) -> Column:
        return ~levels[line_index].eqNullSafe(F.get(levels, line_index - 1))

    def build_block(start: Column, block_index: Column) -> Column:
        stop = F.coalesce(F.get(starts, block_index + 1), F.size(lines))
        content = F.array_join(F.slice(lines, start + 1, stop - start), "\n")
        return F.struct(levels[start].alias("level"), content.alias("content"))

    unquoted_blocks = F.filter("blocks", lambda block: block["level"] == 0)["content"]
    passages = F.transform(
        "blocks", lambda block: _hash_passages(block, min_sentence_characters)
    )
    return (
        messages.select(
            "message_id", "sent_at", "author", F.split(text, "\n").alias("lines")
        )
        .withColumn("levels", F.transform(lines, get_quote_level))
        .withColumn(
            "starts", F.filter(F.sequence(F.lit(0), F.size(levels) - 1), is_block_start)
        )
        .withColumn("blocks", F.transform(starts, build_block))
        .select(
            "message_id",
            "sent_at",
            "author",
            F.btrim(F.array_join(unquoted_blocks, "\n"), F.lit(" \t\n")).alias("text"),
            F.flatten(passages).alias("passages"),
        )
    )


def _hash_passages(block: Column, min_sentence_characters: int) -> Column:
    terminated_text = F.regexp_replace(F.lower(block["content"]), r"\n[ \t>]*\n", ".")
    normalised_text = F.regexp_replace(
        terminated_text, rf"[^\p{{L}}\p{{N}}{SENTENCE_TERMINATORS}]+", ""
    )

    def extract_passages(sentences: Column) -> Column:
        long_sentences = F.filter(
            sentences, lambda sentence: F.length(sentence) >= min_sentence_characters
        )
        return F.array_remove(
            F.array_union(F.array(F.array_join(sentences, "")), long_sentences), ""
        )

    def hash_passage(passage: Column) -> Column:
        char_count = F.length(passage).alias("characters")
        return F.struct(
            block["level"].alias("level"),
            F.xxhash64(passage).alias("passage"),
            char_count,
        )

    # Wrap the sentences in a one-element array so the split is evaluated once, even though it is used twice.
    passages = F.transform(
        F.array(F.split(normalised_text, f"[{SENTENCE_TERMINATORS}]")), extract_passages
    )[0]
    return F.transform(passages, hash_passage)


def _resolve_quote_sources(parsed_df: DataFrame) -> DataFrame:
    """Match each quoted passage to `original`, the latest earlier message that contains it unquoted.

    Unmatched quotes are dropped. Range partitioning on (passage, message) avoids skew by spreading a frequent passage
    over many tasks. Each partition needs only one row from the preceding partitions: their last unquoted passage.
    """
    passages_df = parsed_df.select("message", F.inline("passages"))
    partitioned_df = materialize(
        passages_df.repartitionByRange("passage", "message").withColumn(
            "slice", F.spark_partition_id()
        )
    )
    unquoted = F.when(F.col("level") == 0, F.struct("passage", "message"))
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = partitioned_df.groupBy("slice").agg(
        F.max(F.max(unquoted)).over(preceding_window.orderBy("slice")).alias("carried")
    )
    passage_window = preceding_window.partitionBy("slice", "passage").orderBy(
        "message", F.desc("level")
    )
    source_message = F.coalesce(
        F.max(unquoted["message"]).over(passage_window),
        F.expr("if(carried.passage = passage, carried.message, NULL)"),
    )
    return (
        partitioned_df.join(F.broadcast(carryover_df), "slice")
        .withColumn("original", source_message)
        .filter("level > 0 AND original IS NOT NULL")
    )


def _select_parent_messages(quotes: DataFrame) -> DataFrame:
    return (
        quotes.groupBy("message", "level", "original")
        .agg(F.sum("characters").alias("characters"))
        .groupBy("message")
        .agg(
            F.max(F.struct(-F.col("level"), "characters", "original"))[
                "original"
            ].alias("parent")
        )
    )


def _with_roots(replies: DataFrame) -> DataFrame:
    """Add root and depth by pointer jumping: each iteration doubles the number of replies that a pointer spans."""
    pointers_df = materialize(
        replies.selectExpr(
            "message", "parent", "parent AS root", "1L AS depth", "true AS moved"
        )
    )
    while not pointers_df.filter("moved").isEmpty():
        next_hop_df = pointers_df.selectExpr(
            "message AS root", "root AS next_root", "depth AS further"
        )
        updated_df = lookup_join(
            pointers_df.filter("moved"), next_hop_df, "root"
        ).selectExpr(
            "message",
            "parent",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(further, 0) AS depth",
            "next_root IS NOT NULL AS moved",
        )
        pointers_df = materialize(
            updated_df.unionByName(pointers_df.filter("NOT moved"))
        )
    return pointers_df.drop("moved")
