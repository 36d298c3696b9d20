"""Detect licence statements by Dice similarity to templates over word bigrams.

Statements rarely span a whole document or even a whole sentence, so a match can start at any bigram
in a template. Most start positions can be pruned: a Dice coefficient of ``t`` requires sizes within
a factor of ``(2 - t) / t``, and therefore a dense run of template bigrams. Every passage from the
remaining start positions is scored exactly.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedmart.llm import arrays
from feedmart.llm.jaccard import JaccardBounds
from feedmart.llm.licence_templates import COMMON_TEMPLATES, LicenceTemplate
from feedmart.llm.tasks import ddl_to_arrow_schema, sanitize_utf8, share, make_text_udf

_MATCHES_SCHEMA = (
    "array<struct<licence: string, dice: double, first_line: long, last_line: long>>"
)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[LicenceTemplate] = COMMON_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add or replace ``licences``, the statements found in each full ``text``, with no shuffle.

    Each match has a ``licence``, a ``dice`` coefficient of at least ``threshold``, and a zero-based
    ``first_line`` and ``last_line``. Matching ignores case, punctuation and comment markers, and
    treats "licence" and "license" as equal. Bigrams are compared as multisets. Overlapping matches
    are resolved by highest similarity, then longest passage, then alphabetically by licence.

    A match can end mid-sentence only on the template's last two words or once it reaches the
    template's length. Ending earlier could cut off words that identify a different licence.

    Null or empty text has no matches, and there is no length limit. Each row is scanned
    independently, regardless of its other columns. Templates with fewer than two words never match.
    """
    broadcast_scanner = share(
        documents.sparkSession, _LicenceScanner(templates, threshold)
    )
    result_type = ddl_to_arrow_schema(f"licences {_MATCHES_SCHEMA}")[0].type
    scan_udf = make_text_udf(
        lambda texts: pa.array(broadcast_scanner.value.scan(texts), result_type),
        _MATCHES_SCHEMA,
    )
    return documents.withColumn("licences", scan_udf(sanitize_utf8("text")))


class _Prose(NamedTuple):
    """Normalised words, with the ``bigram`` starting at each and an end-of-sentence flag, ``ends``."""

    bigram: np.ndarray
    line: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Prose":
        lines, line_to_text, line_numbers = arrays.split_lines(texts)
        words = arrays.split_words(lines)
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), r"[^\pL\pN]+", ""
        )
        normalised = pc.replace_substring(normalised, "licenc", "licens")
        is_nonempty = (pc.binary_length(normalised).to_numpy() > 0)[words.code]
        word_ids = words.code[is_nonempty]
        line_idx = words.owner[is_nonempty]

        has_terminator = pc.match_substring_regex(words.distinct, r"""[.!?]["')]*$""")
        is_sentence_end = has_terminator.to_numpy(zero_copy_only=False)[
            word_ids
        ] | np.roll(arrays.starts_run(line_idx), -1)
        left_hashes, right_hashes = arrays.hash_strings(normalised)
        bigrams = left_hashes[word_ids[:-1]] + right_hashes[word_ids[1:]]
        return cls(
            bigrams, line_numbers[line_idx], is_sentence_end, line_to_text[line_idx]
        )


class _LicenceScanner:
    """Matches text against licence templates stored as multisets of hashed bigrams."""

    def __init__(self, templates: Sequence[LicenceTemplate], threshold: float):
        # Dice and Jaccard are monotonically related, so use the equivalent Jaccard threshold.
        self._similar = JaccardBounds(threshold / (2 - threshold))
        template_bigrams = [
            (name, _Prose.of(pa.array([text])).bigram.tolist())
            for name, text in templates
        ]
        self._bags = [
            (licence, Counter(bigrams)) for licence, bigrams in template_bigrams
        ]
        self._endings = [bigrams[-1:] for _, bigrams in template_bigrams]
        vocabulary = sorted({bigram for _, counts in self._bags for bigram in counts})
        self._known = np.array(vocabulary, np.uint64)
        self._members = [
            np.searchsorted(self._known, np.array(list(counts), np.uint64))
            for _, counts in self._bags
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the licence statements in each text, in order of appearance."""
        tokens = _Prose.of(texts)
        bigram_ids = (
            pc.index_in(tokens.bigram, pa.array(self._known)).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(bigram_ids >= 0)
        match_heap = []
        for template_idx, ((_, counts), template_bigram_ids) in enumerate(
            zip(self._bags, self._members)
        ):
            starts = self._openings(
                hits[np.isin(bigram_ids[hits], template_bigram_ids)], counts.total()
            )
            max_ends = np.searchsorted(tokens.text, tokens.text[starts], "right") - 1
            for start, max_end in zip(starts.tolist(), max_ends.tolist()):
                if best_match := min(
                    self._passages(tokens, template_idx, start, max_end), default=None
                ):
                    heapq.heappush(match_heap, best_match)

        is_covered = np.zeros(len(tokens.line), bool)
        selected = []
        while match_heap:
            negative_dice, _, licence, start, end, template_idx = heapq.heappop(
                match_heap
            )
            overlap = is_covered[start : end + 1]
            if not overlap.any():
                is_covered[start : end + 1] = True
                selected.append(
                    (start, licence, -negative_dice, *tokens.line[[start, end]])
                )
                continue
            # A shorter match with the same start may still fit before the one already selected.
            max_end = start + int(overlap.argmax()) - 1
            if best_match := min(
                self._passages(tokens, template_idx, start, max_end), default=None
            ):
                heapq.heappush(match_heap, best_match)
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for start, *statement in sorted(selected):
            results[tokens.text[start]].append(tuple(statement))
        return results

    def _openings(self, hits: np.ndarray, template_size: int) -> np.ndarray:
        """Return the word positions where the similarity bounds allow a template match to start.

        ``hits`` holds the positions of the template's bigrams in the text, and ``template_size`` is
        the number of bigrams in the template.
        """
        min_hits = max(self._similar.smallest_partner(template_size), 1)
        max_length = self._similar.largest_partner(template_size, template_size)
        # A match needs at least ``min_hits`` hits within ``max_length`` bigrams of its start.
        run_ends = hits[min_hits - 1 :]
        run_starts = hits[: len(run_ends)]
        return run_starts[run_ends - run_starts < max_length]

    def _passages(
        self, tokens: _Prose, template_idx: int, start: int, max_end: int
    ) -> Iterator[tuple]:
        """Yield template matches from word ``start`` to at most ``max_end``. The best sorts first."""
        (licence, template_counts), template_suffix = (
            self._bags[template_idx],
            self._endings[template_idx],
        )
        template_size = template_counts.total()
        passage_counts = Counter()
        overlap = 0
        stop = max(
            start,
            min(
                max_end,
                start + self._similar.largest_partner(template_size, template_size),
            ),
        )
        bigrams = tokens.bigram[start:stop].tolist()
        sentence_ends = tokens.ends[start + 1 : stop + 1].tolist()
        for length, (bigram, is_sentence_end) in enumerate(
            zip(bigrams, sentence_ends), 1
        ):
            passage_counts[bigram] += 1
            overlap += passage_counts[bigram] <= template_counts.get(bigram, 0)
            can_end = (
                is_sentence_end or bigram in template_suffix or length >= template_size
            )
            size_sum = length + template_size
            if can_end and self._similar.reached(overlap, size_sum):
                yield -2 * overlap / size_sum, -length, licence, start, start + length, template_idx
