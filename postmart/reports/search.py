"""Keyword search over message text, for a single query or a batch of queries."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from postmart.functions.wildcards import matches_pattern, build_search_pattern
from postmart.relational.grouping import top_per_group
from postmart.relational.joins import lookup_join, prefilter_by_keys
from postmart.relational.sizes import repartition_if_small
from postmart.reports.parameters import (
    QUERY_LENGTH,
    SEARCH_LIMIT,
    accepted_requests,
    of_channel,
)
from postmart.storage.scratch import create_literal_df, materialize

# Result text is truncated to this length; matching uses the full text.
PREVIEW_LENGTH = 500

# Maximum length of the character n-grams used to join words to search patterns.
_NGRAM_SIZE = 3

_PAGE_SCHEMA = """
    match_rank int, message_id bigint, channel_name string, message_date bigint,
    message_text string, view_count int, forward_count int, has_image boolean,
    channel_type string, total_results bigint"""
_MATCH_COLUMNS = ("row_id", "channel_name", "message_id", "message_date", "view_count")
_TIE_BREAK_COLUMNS = (
    "channel_name",
    "message_id",
    "message_date",
    "channel_type",
    "forward_count",
    "has_image",
    "message_text",
)


def search_messages(
    facts: DataFrame,
    channels: DataFrame,
    query: str,
    limit: int = SEARCH_LIMIT.default,
    channel: str | None = None,
) -> DataFrame:
    """Return the most viewed messages matching ``query``, with the total match count.

    Matching is case-insensitive, and ``%`` and ``_`` are wildcards. A single scan counts the
    matches while each task computes a local top N, and nothing is written.
    """
    QUERY_LENGTH.check(len(query))
    SEARCH_LIMIT.check(limit)
    query_df = create_literal_df(facts.sparkSession, [{"query": query}], "query string")
    needle, regex = query_df.select(build_search_pattern("query")).first()[0]

    is_match = matches_pattern(
        F.lower("message_text"), F.lit(needle), F.lit(regex).cast("string")
    )
    channel_lookup = of_channel(channels, channel).select(
        "channel_key", "channel_name", "channel_type"
    )
    if channel:
        facts = facts.filter(
            F.col("channel_key") == channel_lookup.agg(F.max("channel_key")).first()[0]
        )
    matched_facts = facts.filter(F.col("has_text") & is_match).withColumns(
        {"message_text": _preview(), "message_date": F.unix_micros("message_date")}
    )
    observation = Observation()
    matches = lookup_join(
        matched_facts, channel_lookup, ["channel_key"], "inner"
    ).select("view_count", *_TIE_BREAK_COLUMNS)
    matches = matches.observe(observation, F.count("*").alias("total_results"))
    top_matches = matches.orderBy(F.desc("view_count"), *_TIE_BREAK_COLUMNS).take(limit)
    page = [
        {"match_rank": rank, **row.asDict(), **observation.get}
        for rank, row in enumerate(top_matches, 1)
    ]
    page_df = create_literal_df(facts.sparkSession, page, _PAGE_SCHEMA)
    return page_df.withColumn("message_date", F.timestamp_micros("message_date"))


class SearchMatcher:
    """Matches a table's valid search requests against messages.

    A matching message must have a word containing the search's longest space-free literal token.
    A cheap n-gram join of tokens to distinct words finds those words, and only messages with one
    are checked. Duplicate patterns are evaluated once, and no message text is shuffled per n-gram.
    """

    def __init__(self, requests: DataFrame):
        self.requests = accepted_requests(requests, "search")
        self._searches = materialize(
            self.requests.select(
                "request_id",
                F.col("channel_name").alias("only_in"),
                build_search_pattern("query_text").alias("pattern"),
            )
        )

    def matches(self, messages: DataFrame) -> DataFrame:
        """Return request_id, message keys, timestamp and views per search and matching message."""
        texts = repartition_if_small(messages.filter("has_text"), "row_id")
        lowercase_text = F.lower("message_text")
        # Append an empty word as the join key for searches with only wildcards and spaces.
        distinct_words = F.array_distinct(
            F.array_append(F.split(lowercase_text, " "), "")
        )
        words = texts.select("row_id", F.explode(distinct_words).alias("word"))
        word_patterns = materialize(
            self._patterns_by_word(words.select("word").distinct())
        )
        candidates = lookup_join(words, word_patterns, ["word"], "inner").select(
            "row_id", "pattern"
        )
        is_match = matches_pattern(
            lowercase_text, F.col("pattern.needle"), F.col("pattern.regex")
        )
        pattern_matches = materialize(
            texts.join(candidates.distinct(), "row_id")
            .filter(is_match)
            .select("pattern", *_MATCH_COLUMNS)
        )
        channel_filter = F.isnull("only_in") | (
            F.col("only_in") == F.col("channel_name")
        )
        request_matches = lookup_join(
            pattern_matches, self._searches, ["pattern"], "inner"
        ).filter(channel_filter)
        return request_matches.select("request_id", *_MATCH_COLUMNS)

    def _patterns_by_word(self, vocabulary: DataFrame) -> DataFrame:
        """Return the (word, pattern) pairs where the word contains the pattern's longest token."""

        def with_length(token: Column) -> Column:
            return F.struct(F.length(token).alias("size"), token.alias("text"))

        longest_token = F.array_max(
            F.transform(F.split("pattern.needle", " "), with_length)
        )["text"]
        tokens = self._searches.select(
            "pattern", longest_token.alias("piece")
        ).distinct()
        tokens = tokens.withColumn("gram", F.left("piece", F.lit(_NGRAM_SIZE)))

        word = F.col("word")
        positions = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
        ngram_exprs = [
            F.substr(word, F.col("place"), F.lit(i + 1)) for i in range(_NGRAM_SIZE)
        ]
        ngrams = vocabulary.withColumn("place", F.explode(positions))
        ngrams = ngrams.select(word, F.explode(F.array(*ngram_exprs)).alias("gram"))
        candidates = lookup_join(ngrams, tokens, ["gram"], "inner")
        return (
            candidates.filter(word.contains(F.col("piece")))
            .select("word", "pattern")
            .distinct()
        )


def process_search_requests(searches: SearchMatcher, messages: DataFrame) -> DataFrame:
    """Return the most viewed matches and the total match count for each search.

    Matches are ranked without their text, which is joined back only for the returned rows.
    """
    ranked = top_per_group(
        searches.matches(messages).select("request_id", "row_id", "view_count"),
        ["request_id"],
        [F.desc("view_count"), "row_id"],
        SEARCH_LIMIT.high,
        "match_rank",
        total="total_results",
    )
    top_matches = materialize(
        ranked.join(
            searches.requests.select("request_id", "effective_limit"), "request_id"
        )
        .filter(F.col("match_rank") <= F.col("effective_limit"))
        .select("request_id", "match_rank", "row_id", "total_results")
    )
    return (
        prefilter_by_keys(messages, top_matches, ["row_id"])
        .join(top_matches, "row_id")
        .select(
            "request_id",
            "match_rank",
            "row_id",
            "channel_name",
            "message_id",
            "view_count",
            _preview(),
            "total_results",
        )
    )


def summarise_matches(searches: SearchMatcher, matches: DataFrame) -> DataFrame:
    """Return match, channel and view counts and the time range per search, even with no matches."""
    totals = matches.groupBy("request_id").agg(
        F.count("*").alias("match_count"),
        F.count_distinct("channel_name").alias("channel_count"),
        F.sum("view_count").alias("total_views"),
        F.min("message_date").alias("first_match_at"),
        F.max("message_date").alias("last_match_at"),
    )
    return (
        searches.requests.select("request_id")
        .join(totals, "request_id", "left")
        .fillna(0, ["match_count", "channel_count", "total_views"])
    )


def _preview() -> Column:
    return F.substring("message_text", 1, PREVIEW_LENGTH).alias("message_text")
