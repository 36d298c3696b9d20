"""Remove near-duplicate lines using an exact set-similarity join.

The join follows Xiao et al. (2008): tokens are ordered rarest first, candidate pairs must share a
prefix token, and length and positional filters prune most pairs before verification.

One earlier match is enough to remove a line, so each line is first verified against only its best
candidate. Only lines that remain unresolved are compared with all their candidates. This avoids
generating a quadratic number of pairs when a sentence has many variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    ltrim,
    posexplode,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from feedmart.llm import line_sets
from feedmart.llm.jaccard import JaccardBounds
from feedmart.llm.tasks import workspace
from feedmart.operators.frames import alias_columns
from feedmart.operators.prefilter import prefilter_by_keys
from feedmart.operators.skew import SALT, HotKeys, lookup_join
from feedmart.sources.scratch import Scratch, materialize

_LINE_KEY = ["doc_id", "line"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line"]
_WHITESPACE = " \t\x0b\x0c\r"


def deduplicate_lines(
    documents: DataFrame, threshold: float = 0.8, num_counters: int = 2**20
) -> DataFrame:
    """Remove lines from each ``text`` that are near-duplicates of any earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the text. Tokens
    are split on ASCII whitespace and are not normalised. Two lines match if their token sets have a
    Jaccard similarity of at least ``threshold``, even if the earlier line is itself removed.
    Identical sets are detected by a 128-bit hash; all other matches are verified against the text.
    ``num_counters`` sets the size of the broadcast token count table and affects only performance.

    Preserves all columns and adds or replaces ``lines_kept`` and ``lines_removed``. Blank lines are
    always retained and excluded from both counts, so null and empty texts are unchanged. There is
    no length limit. Rows with the same ID and text count as one document and each get the same
    result; rows that share only an ID are ordered by text hash. Rows with a null ID are dropped.
    """
    documents = documents.filter(col("doc_id").isNotNull())
    texts = documents.select(
        alias_columns(
            doc_id=col("doc_id").cast("long"),
            text="text",
            first_line=_line_number_base("text"),
        )
    )
    jaccard = JaccardBounds(threshold)
    with workspace(documents.sparkSession, "lines") as scratch:
        counts = line_sets.token_counts(texts, num_counters)
        token_sets, num_postings = scratch.save_measured(
            line_sets.distinct_token_sets(texts, counts, jaccard), F.sum(size("prefix"))
        )
        duplicates = _SimilaritySelfJoin(
            token_sets, texts, jaccard, scratch
        ).later_matches(num_postings or 0)
        line_number = col("line").bitwiseAND(0xFFFFFFFF)
        retained_lines = materialize(
            token_sets.join(duplicates, _LINE_KEY, "left_anti")
            .groupBy("doc_id", (col("line") - line_number).alias("first_line"))
            .agg(collect_list(line_number.cast("int")).alias("kept"))
        )
    return _keep_lines(documents, retained_lines)


class _SimilaritySelfJoin:
    """Similarity self-join of materialized distinct ``token_sets``, verified against ``texts``."""

    def __init__(
        self,
        token_sets: DataFrame,
        texts: DataFrame,
        jaccard: JaccardBounds,
        scratch: Scratch,
    ):
        self._sets = token_sets
        self._texts = texts
        self._jaccard = jaccard
        self._scratch = scratch
        self._postings = line_sets.postings(token_sets)
        self._hot = HotKeys.find(self._postings, "token")

    def later_matches(self, num_postings: int) -> DataFrame:
        """Return the keys of lines that match an earlier line, given the total posting count."""
        best_candidates = self._scratch.save(
            line_sets.find_best_candidates(
                self._sets, num_postings, self._hot.pieces, self._jaccard
            )
        )
        duplicates = self._verify(best_candidates)

        # A line may still match another candidate, or a line with a different salt for a hot token.
        to_recheck = best_candidates.filter("has_others").select(_LINE_KEY)
        if self._hot:
            hot_postings = self._postings.filter(self._hot.contains("token"))
            to_recheck = to_recheck.union(hot_postings.select(_LINE_KEY))
        to_recheck = to_recheck.distinct().join(duplicates, _LINE_KEY, "left_anti")
        unresolved, num_unresolved = self._scratch.save_measured(to_recheck, count("*"))
        if not num_unresolved:
            return duplicates
        return duplicates.union(self._verify(self._all_candidates(unresolved)))

    def _all_candidates(self, line_keys: DataFrame) -> DataFrame:
        token_sets = prefilter_by_keys(self._sets, line_keys, _LINE_KEY).join(
            line_keys, _LINE_KEY, "left_semi"
        )
        probes = self._scratch.save(line_sets.postings(token_sets))
        index = prefilter_by_keys(self._postings, probes, ["token"])
        earlier = self._hot.scatter(
            index.select("token", struct("*").alias("earlier")), "token"
        )
        later = self._hot.replicate(
            probes.select("token", struct("*").alias("later")), "token"
        )
        pairs = earlier.join(later, ["token", SALT]).filter(
            line_sets.is_candidate_pair(col("later"), col("earlier"), self._jaccard)
        )
        key_columns = [
            f"{side}.{column}" for side in ("later", "earlier") for column in _LINE_KEY
        ]
        return self._scratch.save(
            pairs.select(key_columns).toDF(*_LINE_KEY, *_EARLIER_LINE_KEY)
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Verify materialized candidate ``pairs`` and return the later line's key for each match."""
        line_keys = pairs.select(_LINE_KEY).union(pairs.select(_EARLIER_LINE_KEY))
        exploded_lines = posexplode(split("text", "\n")).alias("number", "words")
        documents = prefilter_by_keys(self._texts, line_keys, ["doc_id"])
        lines = documents.select("doc_id", "first_line", exploded_lines).select(
            "doc_id", (col("first_line") + col("number")).alias("line"), "words"
        )
        lines = self._scratch.save(
            prefilter_by_keys(lines, line_keys, _LINE_KEY).distinct()
        )
        # Either line can appear in many pairs, so use the line number as the skew detection key.
        pair_texts = pairs.select(*_LINE_KEY, *_EARLIER_LINE_KEY).distinct()
        for join_key, text_column in (
            (_EARLIER_LINE_KEY, "other"),
            (_LINE_KEY, "words"),
        ):
            pair_texts = lookup_join(
                pair_texts,
                lines.toDF(*join_key, text_column),
                join_key[::-1],
                skewed_like=pairs,
            )

        def is_similar(left: Column, right: Column) -> Column:
            overlap = size(array_intersect(left, right)).cast("long")
            return self._jaccard.reached(overlap, size(left).cast("long") + size(right))

        is_match = zip_with(
            array(_tokens("words")), array(_tokens("other")), is_similar
        )[0]
        return self._scratch.save(
            pair_texts.filter(is_match).select(_LINE_KEY).distinct()
        )


def _line_number_base(text_column: str) -> Column:
    """Return a hash-based line number offset that distinguishes different texts with the same ID."""
    return shiftleft(F.hash(text_column).cast("long"), 32)


def _tokens(line_column: str) -> Column:
    return array_remove(array_distinct(split(line_column, f"[{_WHITESPACE}]+")), "")


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(_WHITESPACE)) == ""


def _keep_lines(documents: DataFrame, retained_lines: DataFrame) -> DataFrame:
    df = documents.select(
        "doc_id", *alias_columns(first_line=_line_number_base("text"), row=struct("*"))
    )
    df = df.join(retained_lines, ["doc_id", "first_line"], "left").select(
        "row",
        *alias_columns(kept=coalesce("kept", array()), lines=split("row.text", "\n")),
    )
    blank_indices = transform("lines", lambda line, i: when(_is_blank(line), i))
    df = df.withColumn("blank", array_compact(blank_indices))
    output_lines = transform(
        sort_array(concat("kept", "blank")), lambda i: get("lines", i)
    )
    num_removed = size("lines") - size("kept") - size("blank")
    has_text = col("row.text").isNotNull()
    result = (
        col("row")
        .withField("text", when(has_text, array_join(output_lines, "\n")))
        .withField("lines_kept", size("kept"))
        .withField("lines_removed", when(has_text, num_removed).otherwise(0))
    )
    return df.select(result.alias("row")).select("row.*")
