"""Personal data in texts: fixed forms by rule, other spellings by a semi-Markov random field.

Rules find addresses and numbers written in their usual form. People also write
``(017) 555-7713``, ``97[.]51[.]17[.]173`` or ``name [at] example [dot] com``. Where a text has a chain
of digit groups or something like an at sign, the random field looks at every run of up to
``LONGEST`` neighbouring groups as a whole: its digits, separators, shapes, check sum and
what stands around it. Such a run is a candidate of each kind with a score against ordinary
text, and dynamic programming picks the best set of candidates that do not overlap, which
settles borders and kinds together.

The field learns from what the rules find in a bounded sample of the documents: those
spans, the same data rewritten in other common spellings, and the other numbers there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.documents import read_documents, utf8_sha256
from deedflow.llm.personal_rules import KINDS, NOT_DIGIT, is_byte, spans_of_fixed_form

#: Expected number of documents to learn from, and the most snippets of them that are used.
SAMPLE, SNIPPETS = 40_000, 2_000
#: Groups of letters or digits that a candidate has at most.
LONGEST = 8
#: Log-odds against ordinary text from which a candidate counts.
MARGIN = 3.0
#: Fewer digits or characters make no number of interest.
LEAST_DIGITS, LEAST_LENGTH = 4, 7
#: Starting with a digit and looking back from there lets the search skip other characters fast.
NUMBERS = re.compile(r"[0-9](?<![0-9A-Za-z.].)[0-9]*+(?:[ ./()\[\]:,-]{1,4}[0-9]++)*+")
ADDRESS = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[\[({] ?(?:at|AT|@) ?[\])}]) ?"
    r"[A-Za-z0-9-]{1,63}+(?:(?: ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?|\.)[A-Za-z0-9-]{1,63}+)*+"
)
AT_SIGN = re.compile(r"@|[\[({] ?(?:at|AT)")
GROUP = re.compile(r"[\[({] ?(?:at|AT|dot|DOT) ?[\])}]|([0-9A-Za-z]++)")
LAST_WORD = re.compile(r"([^\W\d_]{1,20})[^\w]{0,3}\Z")
#: What separates two groups: blanks, a dot, a hyphen, an at sign, a dot in brackets, anything else.
BLANK, DOT, HYPHEN, AT, BRACKETED, OTHER = range(6)
CONTEXTS = 16


@dataclass
class Groups:
    """Groups of letters or digits in chains, over any number of texts."""

    text: list[int] = field(default_factory=list)
    chain: list[int] = field(default_factory=list)
    start: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    #: Opening signs before the group, 0 to 2, and whether a plus is among them.
    opened: list[int] = field(default_factory=list)
    plus: list[bool] = field(default_factory=list)
    word: list[str] = field(default_factory=list)
    #: The separator before the group, and the bucket of the last word before its chain.
    gap: list[int] = field(default_factory=list)
    context: list[int] = field(default_factory=list)

    def add(self, number: int, text: str, taken: list[tuple[int, int]]) -> None:
        """Add the chains of a text, leaving out groups that overlap ``taken`` spans (in order)."""
        chains = [m.span() for m in ADDRESS.finditer(text)] if AT_SIGN.search(text) else []
        upto = iter([*chains, (len(text) + 1, 0)])
        low, high = next(upto)
        for m in NUMBERS.finditer(text):
            while high and high <= m.start():
                low, high = next(upto)
            if m.end() <= low and m.end() - m.start() >= LEAST_LENGTH and len(NOT_DIGIT.sub("", m[0])) >= LEAST_DIGITS:
                chains.append(m.span())
        blocked = iter([*taken, (len(text) + 1, len(text) + 1)])
        a, b = next(blocked)
        for start, end in sorted(chains):
            before = LAST_WORD.search(text, max(start - 24, 0), start)
            context = crc32(before[1].lower().encode()) % CONTEXTS if before else 0
            last = None
            for m in GROUP.finditer(text, start, end):
                if m[1] is None:
                    continue
                while b <= m.start():
                    a, b = next(blocked)
                if a < m.end() or text[m.end() : m.end() + 1].isalpha():
                    last = None
                    continue
                if last is None:
                    self.chain.append(self.chain[-1] + 1 if self.chain else 0)
                    self.gap.append(OTHER)
                else:
                    self.chain.append(self.chain[-1])
                    self.gap.append(separator(text[last : m.start()]))
                sign = text[max(m.start() - 2, 0) : m.start()]
                self.opened.append(len(sign) - len(sign.rstrip("+(")))
                self.plus.append("+" in sign[len(sign) - self.opened[-1] :])
                for values, value in ((self.text, number), (self.start, m.start()), (self.end, m.end()), (self.word, m[1]), (self.context, context)):
                    values.append(value)
                last = m.end()


def separator(between: str) -> int:
    """Kind of the text between two groups."""
    plain = between.replace(" ", "")
    if not plain:
        return BLANK
    if plain in (".", "-", "@"):
        return {".": DOT, "-": HYPHEN, "@": AT}[plain]
    if plain[0] in "[({" and plain[-1] in "])}":
        inner = plain[1:-1].lower()
        return AT if inner in ("at", "@") else BRACKETED if inner in ("dot", ".") else OTHER
    return OTHER


@dataclass
class Candidates:
    """Runs of groups: first and last group, and what is known of each run as a whole."""

    first: np.ndarray
    last: np.ndarray
    features: np.ndarray


def one_hot(values: np.ndarray, n: int) -> np.ndarray:
    return (np.minimum(values, n - 1)[:, None] == np.arange(n)).astype(np.float32)


def check_sums(words: list[str], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the digits of each run of groups pass the card check sum, from running sums over all digits."""
    digits = np.frombuffer("".join(words).encode(), np.uint8).astype(np.int64) - 48
    digits = np.where((digits >= 0) & (digits < 10), digits, 0)
    doubled = digits * 2 - 9 * (digits > 4)
    even = np.arange(len(digits)) % 2 == 0
    sums = [np.append(0, np.cumsum(np.where(even == e, digits, doubled))) for e in (False, True)]
    at = np.append(0, np.cumsum(np.array([len(w) for w in words], np.int64)))
    a, b = at[first], at[last + 1]
    return np.where((b - 1) % 2 == 0, sums[1][b] - sums[1][a], sums[0][b] - sums[0][a]) % 10 == 0


def candidates(groups: Groups) -> Candidates:
    """All runs of at most LONGEST groups of one chain that have enough digits or an at sign."""
    n = len(groups.word)
    chain, gap, context = (np.array(x, np.int64) for x in (groups.chain, groups.gap, groups.context))
    size = np.array([len(w) for w in groups.word], np.int64)
    letters = np.array([not w.isdigit() for w in groups.word], bool)
    digits = np.where(letters, 0, size)
    runs = [(np.arange(n - k), np.arange(k, n)) for k in range(min(LONGEST, n))]
    first, last = (np.concatenate([r[i] for r in runs]) if runs else np.zeros(0, np.int64) for i in (0, 1))
    inside = chain[first] == chain[last]
    first, last = first[inside], last[inside]

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[last + 1] - sums[first]

    ats = total(gap == AT) - (gap[first] == AT)
    keep = ((total(digits) >= LEAST_DIGITS) & (total(digits) <= 19) & (total(letters) == 0)) | (ats == 1)
    first, last = first[keep], last[keep]
    order = np.lexsort((first, last))
    first, last = first[order], last[order]
    number = last - first + 1
    figures = total(digits)
    gaps = np.stack([total(gap == g) - (gap[first] == g) for g in range(6)], axis=1)
    small = np.array([w.isdigit() and is_byte(w) for w in groups.word], bool)
    worded = total(letters) > 0
    card = (figures >= 14) & ~worded
    after = np.minimum(last + 1, max(n - 1, 0))
    goes_on = (last + 1 < n) & (chain[after] == chain[last])
    began = (first > 0) & (chain[first - 1] == chain[first])
    second = np.minimum(first + 1, last)
    flags = [
        np.ones(len(first)), *(gaps > 0).T, (gaps > 0).sum(1) == 1, worded, card & check_sums(groups.word, first, last), card & ~check_sums(groups.word, first, last),
        (total(small) == number) & (number == 4), (total(size == 4) == number) & (number > 2), size[last] == 4, size[first] == 3, size[second] == 3,
        (size[last] == 4) & (size[second] == 3) & (number > 2), np.array(groups.plus, bool)[first], (np.array(groups.opened, np.int64)[first] > 0),
        goes_on & (gap[after] == BLANK), goes_on & (gap[after] != BLANK), began & (gap[first] == BLANK), began & (gap[first] != BLANK),
    ]
    lengths = np.searchsorted([1, 7, 10, 12, 14, 20], figures, "right")
    parts = [np.column_stack(flags).astype(np.float32), one_hot(number, LONGEST + 1), one_hot(lengths, 7), one_hot(context[first], CONTEXTS)]
    return Candidates(first, last, np.concatenate(parts, axis=1))


FEATURES = 23 + LONGEST + 1 + 7 + CONTEXTS


def log_sum(logs: list[float]) -> float:
    """Logarithm of the sum of the exponentials of a few numbers."""
    top = max(logs)
    return top + math.log(sum(math.exp(x - top) for x in logs)) if len(logs) > 1 else top


def chain_sums(n: int, first: list[int], last: list[int], score: list[float]) -> tuple[list[float], list[float]]:
    """Log-sums over all choices of separate candidates: before each group, and from it on. Candidates are in order of ``last``."""
    before, behind = [0.0] * (n + 1), [0.0] * (n + 1)
    s = len(first)
    at = 0
    for g in range(n):
        ways = [before[g]]
        while at < s and last[at] == g:
            ways.append(before[first[at]] + score[at])
            at += 1
        before[g + 1] = log_sum(ways)
    starts: list[list[int]] = [[] for _ in range(n)]
    for i, f in enumerate(first):
        starts[f].append(i)
    for g in range(n - 1, -1, -1):
        ways = [behind[g + 1], *(behind[last[i] + 1] + score[i] for i in starts[g])]
        behind[g] = log_sum(ways)
    return before, behind


def fit_field(groups: Groups, truth: dict[tuple[int, int], int], rounds: int = 150, ridge: float = 1e-4, step: float = 1.0) -> np.ndarray:
    """Weights (features by kinds) that maximise the likelihood of the true runs, by adaptive gradient steps.

    ``truth`` maps first and last group of a run to its kind.
    """
    runs = candidates(groups)
    weights, scale = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 1e-6)
    first, last = runs.first.tolist(), runs.last.tolist()
    right = np.zeros((len(first), len(KINDS)))
    for i, run in enumerate(zip(first, last, strict=True)):
        if run in truth:
            right[i, truth[run]] = 1
    for _ in range(rounds if right.any() else 0):
        scores = runs.features @ weights
        before, behind = map(np.array, chain_sums(len(groups.word), first, last, np.logaddexp.reduce(scores, axis=1).tolist()))
        likely = np.exp(before[runs.first][:, None] + scores + behind[runs.last + 1][:, None] - before[-1])
        gradient = runs.features.T @ (right - likely) / right.sum() - ridge * weights
        scale += gradient**2
        weights += step * gradient / np.sqrt(scale)
    if not right.any():
        weights[0] = -100
    return weights


def best_runs(runs: Candidates, weights: np.ndarray, margin: float = MARGIN) -> list[tuple[int, int, int]]:
    """First group, last group and kind of the candidates in the best choice that does not overlap."""
    scores = runs.features @ weights
    best, kind = scores.max(1, initial=-np.inf), scores.argmax(1) if len(scores) else np.zeros(0, int)
    at = np.flatnonzero(best >= margin)
    first, last = runs.first[at].tolist(), runs.last[at].tolist()
    # The best total of the candidates so far, each with the one it was reached by.
    ends, totals, chosen = [-1], [0.0], [(None, None)]
    for i, (a, b) in enumerate(zip(first, last, strict=True)):
        before = int(np.searchsorted(ends, a, "left")) - 1
        total = totals[before] + best[at[i]]
        if total > totals[-1]:
            if ends[-1] == b:
                ends.pop(), totals.pop(), chosen.pop()
            ends.append(b), totals.append(total), chosen.append((i, before))
    out, place = [], len(ends) - 1
    while place > 0:
        i, place = chosen[place]
        out.append((first[i], last[i], int(kind[at[i]])))
    return out[::-1]


def other_spelling(kind: int, found: str) -> tuple[str, str] | None:
    """The same data in a common spelling that the rules miss, and ordinary numbers with its digits."""
    digits = NOT_DIGIT.sub("", found)
    way = crc32(found.encode())
    if KINDS[kind] == "email":
        name, domain = (re.sub(r"(?<=[A-Za-z])\.?[0-9]+", "", found) if way % 2 else found).split("@")
        dot = (".", " [dot] ", "(dot)")[way // 6 % 3]
        return f"{name}{('(at)', ' [at] ', ' @ ')[way // 2 % 3]}{domain.replace('.', dot)}", ""
    if KINDS[kind] == "ip":
        return found.replace(".", ("[.]", " . ", "(.)")[way % 3]), ""
    if KINDS[kind] == "card":
        sep = (".", " / ", " - ", "  ")[way % 4]
        return sep.join(digits[i : i + 4] for i in range(0, len(digits), 4)), f"{digits[:4]}-0{digits[4] if digits[4] > '0' else 1}-1{digits[5]} 1{digits[6]}:{digits[7:9]}"
    area, exchange, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    forms = (f"({area}) {exchange}-{line}", f"{area}-{exchange}-{line}", f"{area}.{exchange}.{line}", f"{area} {exchange} {line}", f"00{digits[:-10] or 1} {area} {exchange} {line}")
    return forms[way % len(forms)], (f"{digits[0]},{exchange},{area}", f"{line}-{digits[-6:-2]}", f"{exchange}{area}{line}")[way % 3]


def lessons(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Snippets with the start, end and kind of the personal data in them; kind -1 for ordinary numbers."""
    spans = spans_of_fixed_form(text)
    for start, kind, end in spans:
        left, right = text[max(start - 24, 0) : start], text[end : end + 4]
        # Groups of digits beside the span would not be labelled.
        left, right = (re.sub(r"[0-9@]", "", x) for x in (left, right))
        spelling, ordinary = other_spelling(kind, text[start:end])
        for written in (text[start:end], spelling):
            yield f"{left}{written}{right}", len(left), len(left) + len(written), kind
        if ordinary:
            yield f"{left}{ordinary}{right}", 0, 0, -1
    others = Groups()
    others.add(0, text, merged(spans))
    for i in range(len(others.word)):
        if i == 0 or others.chain[i] != others.chain[i - 1]:
            stop = next((k for k in range(i, len(others.word)) if others.chain[k] != others.chain[i]), len(others.word)) - 1
            before = re.sub(r"[0-9@]", "", text[max(others.start[i] - 24, 0) : others.start[i]])
            yield f"{before}{text[others.start[i] : others.end[min(stop, i + LONGEST)]]}", 0, 0, -1


def merged(spans: Iterable[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """What spans (start, kind, end) in order cover, as separate ranges."""
    out: list[tuple[int, int]] = []
    for start, _, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def fit_personal_data(docs: DataFrame, sample: int = SAMPLE, snippets: int = SNIPPETS) -> np.ndarray:
    """Learn from at most ``snippets`` snippets of about ``sample`` documents, drawn by hashes; at most five of each document."""

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for text in batch.column("text").to_pylist() for x in sorted(set(lessons(text)), key=lambda x: crc32(x[0].encode()))[:5]]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("snippet", "start", "stop", "kind"), r, strict=True)) for r in rows],
                pa.schema([("snippet", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.int32())]),
            )

    draw = F.pmod(F.xxhash64("doc_id", F.lit("personal")), F.lit(1 << 30)) / (1 << 30)
    chosen = docs.where(draw < sample / max(docs.count(), 1)).where(F.col("text").rlike("[0-9@]")).select("text")
    taught = chosen.mapInArrow(teach, "snippet string, start int, stop int, kind int").distinct()
    taught = sorted(taught.orderBy(F.xxhash64("snippet"), *taught.columns).limit(snippets).collect())
    groups, truth = Groups(), {}
    for i, row in enumerate(taught):
        begin = len(groups.word)
        groups.add(i, row["snippet"], [])
        own = [g for g in range(begin, len(groups.word)) if groups.start[g] >= row["start"] and groups.end[g] <= row["stop"]]
        if own and row["kind"] >= 0:
            truth[own[0], own[-1]] = row["kind"]
    return fit_field(groups, truth)


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Personal data of every whole text: ``doc_id`` and ``found``, an array of ``kind``, ``start``, ``end`` and ``by_rule``.

    Positions count characters; ``end`` is exclusive. Spans are in order of start, then of
    KINDS. Spans by rule may overlap if their kinds differ, others overlap nothing. Null
    and empty texts have none. Rows with equal ids are judged each by itself.
    """
    kind_of = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, spans = Groups(), []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ruled = spans_of_fixed_form(text or "")
                spans.append([(a, k, b, True) for a, k, b in ruled])
                if text:
                    groups.add(i, text, merged(ruled))
            if groups.word:
                for a, b, kind in best_runs(candidates(groups), weights):
                    start = groups.start[a] - (groups.opened[a] if KINDS[kind] == "phone" else 0)
                    spans[groups.text[a]].append((start, kind, groups.end[b], False))
            found = [[{"kind": KINDS[k], "start": a, "end": b, "by_rule": r} for a, k, b, r in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind_of))], ["doc_id", "found"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(find, "doc_id long, found array<struct<kind string, start int, end int, by_rule boolean>>")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with the number of each kind found by rule and a digest of those."""
    docs = read_documents(spark, folder)
    ruled = F.filter("found", lambda s: s["by_rule"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs, fit_personal_data(docs)).select(
        "doc_id", *map(number, KINDS), utf8_sha256(listed(ruled)).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
