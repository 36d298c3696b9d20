"""Unicode script detection by code point range, and word segmentation into single-script runs."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedmart.llm import arrays

# Unicode blocks of the most widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "latin": ((0x0000, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "tamil": ((0x0B80, 0x0BFF),),
    "telugu": ((0x0C00, 0x0C7F),),
    "thai": ((0x0E00, 0x0E7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "ethiopic": ((0x1200, 0x139F),),
    "kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)),
}
# Script ids start at 1. The last id covers all unlisted scripts, and 0 marks non-word characters.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

# All letters are in the first four Unicode planes.
_CODE_POINTS = 0x40000


class ScriptWords(NamedTuple):
    """Dictionary-encoded words of a text batch, with script and letter count per distinct word."""

    offsets: np.ndarray
    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spellings: pa.Array
    script: np.ndarray
    letters: np.ndarray


class Alphabet:
    """Lookup tables for each code point's letter flag, script and lower-case form."""

    def __init__(self):
        characters = list(map(chr, range(_CODE_POINTS)))
        category = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self._is_letter = category == "L"
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self._script = np.full(_CODE_POINTS, SCRIPT_COUNT - 1, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in blocks:
                self._script[first : last + 1] = script_id
        # Treat combining marks as word characters, since many scripts use them as vowels.
        self._script[~self._is_letter & (category != "M")] = 0

    def words(self, texts: pa.Array) -> ScriptWords:
        """Split texts into lower-case UTF-32 words, with positions measured in code points."""
        strings = arrays.as_list(texts)
        points = np.frombuffer(" ".join(strings).encode("utf-32-le"), "<u4")
        text_starts = arrays.sizes_to_offsets(
            np.array([len(string) + 1 for string in strings])
        )
        script = self._script.take(points, mode="clip")
        runs = arrays.run_offsets(script)
        is_word = script[runs[:-1]] > 0
        start, end = runs[:-1][is_word], runs[1:][is_word]

        lowered = self._lower[points[script > 0]]
        encoded = arrays.from_bytes(
            lowered, 4 * arrays.sizes_to_offsets(end - start)
        ).dictionary_encode()
        vocab_points, vocab_offsets = code_points(encoded.dictionary)
        offsets = np.searchsorted(start, text_starts)
        shift = np.repeat(text_starts[:-1], np.diff(offsets))
        return ScriptWords(
            offsets,
            encoded.indices.to_numpy(),
            start - shift,
            end - shift,
            encoded.dictionary,
            self._script[vocab_points[vocab_offsets[:-1]]],
            arrays.segment_sums(self._is_letter[vocab_points], vocab_offsets),
        )


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of UTF-32 words, and the word offsets."""
    data, offsets = arrays.to_bytes(words)
    return data.view("<u4"), offsets // 4
