"""Secret detection using regex rules and a token-efficiency test.

BPE encodes human-written text as long tokens and random strings as short ones. A key-like string that averages only
one or two characters per token is therefore flagged, unless it matches a known digest or identifier format, which looks
equally random but is not a credential. The scan runs in a single pass without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.frames import select_texts
from curbline.llm.vocabularies import load_ranks

# Rule name -> (pattern, minimum secret length). The pattern's last capture group is the secret.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"

_KEY_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_NON_SECRET_PATTERN = re.compile(
    r"""
      (?i: (?:0x)? (?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}) )  # digests
    | (?i: (?:md5|sha1|sha256|sha384|sha512)-.+ )                                       # integrity attributes
    | (?i: (?:[a-z/_-]*[/_-])? [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )          # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                                       # ULIDs
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                                        # content addresses
    | [0-9TZ+/_-]+                                                                      # numbers and times
    | [A-Z]?[a-z+/_-]+ | [A-Z+/_-]+                                                     # words, names and paths
    | (?: (?>[A-Z]?[a-z]+|[A-Z]*) [0-9]{0,4}+ (?:[/_-]|\Z) )++                          # names with numbered parts
    """,
    re.VERBOSE,
)
_NON_SECRET_PREFIX_PATTERN = re.compile(
    r"""(?i)\b(?:md5|sha-?\d+|hash|digest|checksum|commit|etag|uuid|id)["']?[ :=]+["']?\Z"""
)
_LOOKBEHIND_CHARS = 24

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_start": pa.int64(),
    }
)
_SCHEMA = "doc_id long, spans array<struct<kind string, start long, end long, secret_start long>>"


def scan_secrets(
    docs: DataFrame, ranks_file: str, max_characters_per_token: float = 1.8
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for each row of ``docs``, using the tiktoken vocabulary in ``ranks_file``.

    Each span has a ``kind`` (a ``RULES`` key or ``RANDOM_KIND``), the match's ``start`` and exclusive ``end`` in code
    points, and the ``secret_start`` offset where redaction should begin. Spans of the same kind are leftmost,
    non-overlapping matches. Spans are sorted by start, then by kind in the order above. Random strings already covered
    by a rule are not reported again.

    Texts are never truncated, and null or empty texts have no spans. IDs are passed through, so they may be null or
    duplicated. Empty input produces an empty result.
    """
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(
        load_ranks(ranks_file)
    )
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _ in RULES.values()), _KEY_CANDIDATE_PATTERN]
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[]] * len(batch)
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], prefilter_pattern)
            ):
                spans[row] = _find_secret_spans(
                    batch["text"][row].as_py(),
                    broadcast_encoding.value,
                    max_characters_per_token,
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    return select_texts(docs).mapInArrow(scan_partition, _SCHEMA)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _find_secret_spans(
    text: str, encoding: tiktoken.Encoding, max_characters_per_token: float
) -> list[tuple[str, int, int, int]]:
    spans, covered = [], np.zeros(len(text), bool)
    for kind, (pattern, min_length) in RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                spans.append((kind, *match.span(), match.start(1)))
                covered[slice(*match.span())] = True
    for match in re.finditer(_KEY_CANDIDATE_PATTERN, text):
        start, end = match.span()
        if covered[start:end].all() or _is_non_secret(text, start, end):
            continue
        if end - start <= max_characters_per_token * _count_tokens(match[0], encoding):
            spans.append((RANDOM_KIND, start, end, start))
    return sorted(spans, key=lambda span: span[1])


def _is_non_secret(text: str, start: int, end: int) -> bool:
    prefix_start = max(0, start - _LOOKBEHIND_CHARS)
    return bool(
        _NON_SECRET_PATTERN.fullmatch(text, start, end)
        or _NON_SECRET_PREFIX_PATTERN.search(text, prefix_start, start)
    )


def _count_tokens(
    candidate: str, encoding: tiktoken.Encoding, chunk_size: int = 1024
) -> int:
    """Count tokens in chunks, because BPE merging takes quadratic time on a single very long word."""
    return sum(
        len(encoding.encode_ordinary(candidate[i : i + chunk_size]))
        for i in range(0, len(candidate), chunk_size)
    )
