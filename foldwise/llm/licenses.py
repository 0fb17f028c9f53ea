"""Detect licence statements using dictionary-based compression.

A passage that quotes a licence compresses better with that licence as the dictionary. Passages around licence
keywords are compressed against every template, the templates are ranked by bytes saved, and the top candidates
are verified with a word-level diff.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from foldwise.llm.frames import apply_arrow_udf, cache_per_worker, text_of
from foldwise.llm.license_templates import LICENSE_KEYWORDS, NEGATIONS, TEMPLATES

N_TOP_CANDIDATES = 6
# Templates that save this much are also candidates, since variants of another statement's licence may outrank them.
MIN_BYTES_SAVED_PER_WORD = 1
MIN_RUN_WORDS = 4
MAX_CHANGED_RATIO = 0.15

# Zstandard does not search for matches in the last bytes of a dictionary or of its input.
_PADDING = "~" * 16
_DICTIONARY_SIZE = 4096
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_FINDING_FIELDS = {
    "license": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "bytes_saved": pa.int32(),
    "missing": pa.list_(pa.string()),
    "added": pa.list_(pa.string()),
}
_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: bigint, end: bigint, bytes_saved: int, "
    "missing: array<string>, added: array<string>>>"
)

Phrase = tuple[str, ...]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add a `findings` column listing all licence statements in the text, in order of appearance.

    `templates` holds (licence name, notice text) pairs. Each finding has the `license`, its range in code points,
    the `bytes_saved` by its template, and the words `missing` from or `added` to the template. Matching ignores
    case, punctuation and line breaks. Up to 15% of the template's words may differ, but a match is rejected if a
    number or negation differs, or if it directly follows a negation. Ties are broken by closest match, then name.

    Null and empty texts have no findings. An existing `findings` column is overwritten, and other columns pass
    through. Returns one row per input row, including duplicates, so empty input gives empty output. No shuffle
    is required.
    """
    for name, notice in templates:
        if not any(keyword in notice.lower() for keyword in keywords):
            raise ValueError(
                f"A template of {name} holds none of the cues, and could never be found."
            )
    get_scanner = cache_per_worker(
        (list(templates), list(keywords)), lambda args: LicenseScanner(*args)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = get_scanner()
        keyword_mask = pc.match_substring_regex(
            texts, scanner.cue.pattern, ignore_case=True
        ).to_pylist()
        findings = [
            scanner.scan(texts[i].as_py()) if has_keyword else []
            for i, has_keyword in enumerate(keyword_mask)
        ]
        return pa.array(findings, pa.list_(pa.struct(_FINDING_FIELDS)))

    return docs.withColumn(
        "findings", apply_arrow_udf(scan_batch, _FINDINGS_SCHEMA, text_of(text_column))
    )


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    bytes_saved: int
    missing: list[str]
    added: list[str]


class LicenseScanner:
    """Matches text against licence templates, using each template as the raw dictionary of its own compressor."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        keywords: Sequence[str] = LICENSE_KEYWORDS,
    ):
        self.cue = re.compile("|".join(map(re.escape, keywords)))
        self._templates = [
            (name, tuple(_WORD.findall(notice.lower())))
            for name, notice in sorted(templates)
        ]
        self._compressors = [_build_compressor(words) for _, words in self._templates]
        self._unaided = _build_compressor(())
        self._vocabulary = {word for _, words in self._templates for word in words}
        self._reach = round(
            (1 + MAX_CHANGED_RATIO)
            * max((len(words) for _, words in self._templates), default=1)
        )
        self._statements = lru_cache(maxsize=2**12)(self._find_statements)

    def scan(self, text: str) -> list[Finding]:
        """Return the licence statements in `text`, with ranges in code points."""
        words = tuple(map(str.lower, _WORD.findall(text)))
        findings = [
            finding._replace(
                start=block_start + finding.start, end=block_start + finding.end
            )
            for block_start, block_end in self._blocks(words)
            for finding in self._statements(words[block_start:block_end])
        ]
        # Deduplicate: overlapping blocks can match the same statement twice, either fully or partially.
        deduplicated = []
        for finding in sorted(
            findings, key=lambda finding: (finding.start, -finding.end)
        ):
            if not deduplicated or deduplicated[-1].end <= finding.start:
                deduplicated.append(finding)
        spans = [word.span() for word in _WORD.finditer(text)] if deduplicated else []
        return [
            finding._replace(
                start=spans[finding.start][0], end=spans[finding.end - 1][1]
            )
            for finding in deduplicated
            if not _is_negated(text, spans, finding.start)
        ]

    def ranking(self, block: Phrase) -> list[tuple[int, str, Phrase]]:
        """Return (bytes saved on `block`, name, words) per template, sorted by descending bytes saved per word."""
        # Drop out-of-vocabulary words and short runs with no keyword. Their compression noise masks short templates.
        runs = (
            " ".join(words)
            for in_vocab, words in groupby(block, self._vocabulary.__contains__)
            if in_vocab
        )
        candidate_runs = (
            run
            for run in runs
            if run.count(" ") >= MIN_RUN_WORDS - 1 or self.cue.search(run)
        )
        data = f" {' ~ '.join(candidate_runs)} {_PADDING}".encode()
        baseline_size = len(self._unaided.compress(data))
        savings = (
            baseline_size - len(compressor.compress(data))
            for compressor in self._compressors
        )
        scored = (
            (bytes_saved, *template)
            for bytes_saved, template in zip(savings, self._templates)
        )
        return sorted(scored, key=lambda entry: -entry[0] / len(entry[2]))

    def _blocks(self, words: Phrase) -> Iterator[tuple[int, int]]:
        """Yield bounded word ranges so that every statement around a keyword is fully contained in one of them."""
        keyword_matches = set(filter(self.cue.search, set(words)))
        covered_until = -1
        for index, word in enumerate(words):
            if word in keyword_matches and index > covered_until:
                covered_until = index + self._reach // 2
                yield max(index - self._reach, 0), covered_until + self._reach

    def _find_statements(self, block: Phrase) -> list[Finding]:
        """Find the best verified match in `block`, then recurse on both sides of it. Ranges are word offsets."""
        if not self.cue.search(" ".join(block)):
            return []
        verified = [
            (len(words) - 2 * len(match.missing) - len(match.added), -rank, match)
            for rank, (bytes_saved, name, words) in enumerate(self.ranking(block))
            if rank < N_TOP_CANDIDATES
            or bytes_saved >= MIN_BYTES_SAVED_PER_WORD * len(words)
            if (match := _verify_match(name, bytes_saved, words, block))
        ]
        if not verified:
            return []
        *_, best = max(verified)
        trailing = self._statements(block[best.end :])
        shifted = (
            finding._replace(start=best.end + finding.start, end=best.end + finding.end)
            for finding in trailing
        )
        return [*self._statements(block[: best.start]), best, *shifted]


def _build_compressor(words: Phrase) -> zstandard.ZstdCompressor:
    """Build a compressor that uses `words` as its raw dictionary.

    Zstandard sizes its match tables from the dictionary, so padding to a minimum size keeps results comparable.
    """
    content = f" {' '.join(words)} {_PADDING}".rjust(_DICTIONARY_SIZE, "~").encode()
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=_DICTIONARY_SIZE, min_match=7
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _verify_match(
    name: str, bytes_saved: int, template: Phrase, block: Phrase
) -> Finding | None:
    """Return the template's range in `block` and the word-level diff.

    Returns None if too many words differ, or if a number or negation differs.
    """
    max_changes = int(MAX_CHANGED_RATIO * len(template))
    if len(set(template).difference(block)) > max_changes:
        return None
    anchor = SequenceMatcher(None, template, block, autojunk=False).find_longest_match()
    window_start = max(anchor.b - anchor.a - max_changes, 0)
    window = block[window_start : anchor.b - anchor.a + len(template) + max_changes]
    runs = SequenceMatcher(
        None, template, window, autojunk=False
    ).get_matching_blocks()[:-1]
    start, end = runs[0].b, runs[-1].b + runs[-1].size
    template_matches, window_matches = (
        {run[side] + i for run in runs for i in range(run.size)} for side in (0, 1)
    )
    missing = [
        word for index, word in enumerate(template) if index not in template_matches
    ]
    added = [
        window[index] for index in range(start, end) if index not in window_matches
    ]
    # Allow missing numbers in templates with numbered clauses, since copies often use bullets instead.
    words_to_check = added if "1" in template else missing + added
    changes_meaning = NEGATIONS.intersection(missing + added) or any(
        word[0].isdigit() for word in words_to_check
    )
    if changes_meaning or len(missing) + len(added) > max_changes:
        return None
    return Finding(
        name, window_start + start, window_start + end, bytes_saved, missing, added
    )


def _is_negated(text: str, spans: list[tuple[int, int]], start_index: int) -> bool:
    """Return whether either of the two words before a statement, within the same sentence, is a negation."""
    prefix = re.split(
        r"[.;:!?\n]", text[spans[max(start_index - 2, 0)][0] : spans[start_index][0]]
    )[-1]
    return not NEGATIONS.isdisjoint(_WORD.findall(prefix.lower()))
