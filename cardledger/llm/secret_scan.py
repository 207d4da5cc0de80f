"""Secret scan: find credentials and keys in documents, and remove them.

Three patterns find what is known by its form: values assigned to names like
``password``, access key ids, and long runs of hex digits. Other long strings
are judged by whether they look random for the encoding their characters
suggest (hex, base32 or base64):

* a battery of tests, each under the assumption of independent, uniform
  characters: chi-squared over the alphabet, runs above and below its middle,
  and correlation of neighbours; a string that fails any of them is no key;
* a false-discovery control over the candidates of a document. The likelihood
  ratio of random characters to ordinary writing exceeds 1/p with chance p at
  most if the string is ordinary, so its inverse serves as p-value for the
  Benjamini-Hochberg procedure. The ratio multiplies over characters, so short
  strings need clearer evidence than long ones.

Positions count code points, ends are exclusive. Matches of one pattern don't
overlap; those of different patterns may. A random string is reported only
where no pattern matched.

Edge cases: null and empty texts have no spans; rows are judged one by one, so
repeated rows get equal results and null ids stay. Other columns don't matter.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": re.compile(ASSIGN, re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST_LENGTH = {"assign": 8, "access": 16, "hex": 32, "random": 20}
# Texts without a match here hold nothing for the pattern; this is searched for a whole batch at once.
SIEVES = {"assign": f"(?i){ASSIGN}", "access": r"AKIA[A-Z0-9]{12}", "hex": r"[0-9a-f]{32}", "random": r"[A-Za-z0-9+/_=-]{20}"}

# Equals signs belong to a candidate only as padding at its end, so a value is told apart from the name before it.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]++(?:=++(?![A-Za-z0-9+/_-]))?")
FALSE_DISCOVERY_RATE = 0.01
LEAST_TEST_P = 0.001
PLACEHOLDER = "[SECRET]"

_ENCODINGS = (
    (re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]+|(?=.*[0-9])(?=.*[A-F])[0-9A-F]+"), "0123456789abcdef"),
    (re.compile(r"(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+=*"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
# Letter frequencies of English in percent, and the share of each kind of character in ordinary long strings.
_LETTERS = dict(zip(
    "abcdefghijklmnopqrstuvwxyz",
    (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074),
))
_LOWER_SHARE, _UPPER_SHARE, _DIGIT_SHARE, _SIGN_SHARE = 0.75, 0.1, 0.1, 0.05


def _ordinary(c: str) -> float:
    if c.isdigit():
        return _DIGIT_SHARE / 10
    if c.lower() in _LETTERS:
        return (_UPPER_SHARE if c.isupper() else _LOWER_SHARE) * _LETTERS[c.lower()] / 100
    return _SIGN_SHARE / 4


def _normal_tail(z: float) -> float:
    """Chance that a standard normal value is at least |z| from zero."""
    return math.erfc(abs(z) / math.sqrt(2))


def battery(codes: np.ndarray, size: int) -> float:
    """Smallest p-value of the three tests, tripled, for letters numbered 0 to size - 1."""
    n = len(codes)
    seen = Counter(codes.tolist())
    chi = sum(v * v for v in seen.values()) * size / n - n
    cube = ((max(chi, 0) / (size - 1)) ** (1 / 3) - (1 - 2 / (9 * (size - 1)))) / math.sqrt(2 / (9 * (size - 1)))
    uniform = 0.5 * math.erfc(cube / math.sqrt(2))
    high = codes >= size / 2
    a = int(high.sum())
    b = n - a
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 2 * a * b / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    in_runs = _normal_tail((runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    centred = codes - codes.mean()
    power = float(centred @ centred)
    serial = _normal_tail(float(centred[1:] @ centred[:-1]) / power * math.sqrt(n)) if power else 0.0
    return min(1.0, 3 * min(uniform, in_runs, serial))


def random_strings(text: str) -> list[tuple[int, int]]:
    """Spans of long strings that look like encoded random bytes."""
    tried = []
    for m in CANDIDATE.finditer(text):
        if len(m[0]) < LEAST_LENGTH["random"]:
            continue
        for form, alphabet in _ENCODINGS:
            if form.fullmatch(m[0]):
                body = m[0].rstrip("=").replace("-", "+").replace("_", "/")
                body = body.lower() if len(alphabet) == 16 else body
                codes = np.array([alphabet.index(c) for c in body])
                evidence = -sum(math.log(len(alphabet) * _ordinary(c)) for c in m[0].rstrip("="))
                tried.append((math.exp(-min(max(evidence, 0.0), 700.0)), battery(codes, len(alphabet)), m.span()))
                break
    tried.sort()
    passing = [k for k, (p, _, _) in enumerate(tried, 1) if p <= FALSE_DISCOVERY_RATE * k / len(tried)]
    return sorted(span for _, fit, span in tried[: max(passing, default=0)] if fit >= LEAST_TEST_P)


def find_spans(text: str, kinds: tuple[str, ...] = KINDS) -> list[tuple[int, int, str]]:
    """All (start, end, kind), by start and then in the order of ``KINDS``."""
    spans = []
    for kind, pattern in PATTERNS.items():
        if kind in kinds:
            for m in pattern.finditer(text):
                if len(m[2] if kind == "assign" else m[0]) >= LEAST_LENGTH[kind]:
                    spans.append((*m.span(), kind))
    if "random" in kinds:
        known = list(spans)
        spans += [(a, b, "random") for a, b in random_strings(text) if not any(a < y and x < b for x, y, _ in known)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _spans_of(texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, str]]]]:
    """(row, spans) of the texts that have any; most texts are ruled out without becoming Python objects."""
    texts = pc.fill_null(texts, "")
    hits = {kind: pc.match_substring_regex(texts, sieve).to_numpy(zero_copy_only=False) for kind, sieve in SIEVES.items()}
    for row in np.flatnonzero(np.logical_or.reduce(list(hits.values()))).tolist():
        spans = find_spans(texts[row].as_py(), tuple(k for k in KINDS if hits[k][row]))
        if spans:
            yield row, spans


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def describe_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: counts per pattern, a digest of the patterns' spans, and all spans as text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            n = len(batch)
            counts = {kind: np.zeros(n, np.int64) for kind in PATTERNS}
            digests, listed = [nothing] * n, [""] * n
            for row, spans in _spans_of(batch.column("text")):
                base = [s for s in spans if s[2] != "random"]
                for _, _, kind in base:
                    counts[kind][row] += 1
                digests[row] = hashlib.sha256(_listed(base).encode()).hexdigest()
                listed[row] = _listed(spans)
            columns = [batch.column("doc_id"), *map(pa.array, counts.values()), pa.array(digests, pa.string()), pa.array(listed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{k}" for k in counts), "base_sha256", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        task, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each stretch covered by spans replaced by one placeholder."""
    out, at = [], 0
    for a, b, _ in spans:
        if a >= at:
            out += [text[at:a], PLACEHOLDER]
        at = max(at, b)
    return "".join([*out, text[at:]])


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All rows and columns, with secrets in ``text`` replaced; ``n_chars`` follows the text where that column exists."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            texts = batch.column(column)
            changed = {row: redact(texts[row].as_py(), spans) for row, spans in _spans_of(texts)}
            if changed:
                mask = np.zeros(len(batch), bool)
                mask[list(changed)] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(list(changed.values()), texts.type))
                batch = batch.set_column(column, batch.schema.field(column), texts)
            yield batch

    clean = documents.mapInArrow(task, documents.schema)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.length("text").cast(kind))
    return clean


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets found in every document."""
    return describe_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
