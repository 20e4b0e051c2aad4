"""Find credentials and tell copied examples from live-looking ones by who holds them.

A credential that many owners have in their texts is an example from some manual.
One that a single owner has, and that looks random, may well be in use.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import arrow_schema, ready, steps, stored

KINDS = ("assign", "access", "hex", "live", "copied")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
REDACTED = "[secret]"

_SPAN = "struct<kind:int,start:int,end:int,value_start:int,value:binary,random:boolean>"


def find_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Kind, start, end and start of the credential itself, by start, then by kind."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 8]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return [(kind, start, end, value) for start, kind, end, value in sorted(found)]


def looks_random(value: str) -> bool:
    """Whether a value has the length and variety of a generated key."""
    return len(value) >= 16 and len(set(value)) >= 8 and any(c.isdigit() for c in value)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span by start, then by kind, joined by commas."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], x[0], x[2])))


def candidates(docs: DataFrame, owner: str = "source") -> DataFrame:
    """One stored row per document with its candidate spans and hashes of their values."""
    ready(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.col(owner).cast("string").alias("owner"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            spans = [[{"kind": k, "start": s, "end": e, "value_start": v,
                       "value": hashlib.blake2b(text[v:e].encode(), digest_size=16).digest(),
                       "random": looks_random(text[v:e])} for k, s, e, v in find_spans(text)]
                     for text in (t or "" for t in part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(spans, listed)], ["row", "doc_id", "owner", "spans"])

    listed = arrow_schema(f"spans array<{_SPAN}>").field(0).type
    return stored(rows.mapInArrow(run, f"row long, doc_id long, owner string, spans array<{_SPAN}>"), "secret-candidates")


def copied_values(found: DataFrame, owners: int = 3) -> DataFrame:
    """Hashes of values that at least so many owners hold.

    Counted over the whole corpus; a value's rows are reduced to distinct pairs
    before they meet, so a value that is everywhere costs no more than its pairs.
    How many documents hold it does not matter: one owner may repeat a key in use
    in every footer.
    """
    pairs = found.select("owner", F.explode("spans.value").alias("value")).distinct()
    return pairs.groupBy("value").agg(F.count("owner").alias("owners")).where(F.col("owners") >= owners).select("value")


def _with_copied(found: DataFrame, copied: DataFrame) -> DataFrame:
    """Candidates with ``copied``, the values of each row that are copied examples."""
    marked = (found.select("row", F.explode("spans.value").alias("value")).distinct().join(copied, "value")
              .groupBy("row").agg(F.collect_list("value").alias("copied")))
    return found.join(marked, "row", "left")


def secret_report(docs: DataFrame, owner: str = "source") -> DataFrame:
    """All credential spans of every document, with what the corpus says about them.

    Besides the spans found by pattern, a value that few owners hold and that
    looks random adds a ``live`` span, and a widely copied one a ``copied`` span.
    Positions count code points, ends are exclusive. A null text has no spans.
    Repeated rows are reported each; a missing owner counts as none.
    """
    found = candidates(docs, owner)
    rows = _with_copied(found, copied_values(found)).select("doc_id", "spans", "copied")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            out = []
            for doc, spans, copied in zip(*(c.to_pylist() for c in part.columns)):
                base = [(s["kind"], s["start"], s["end"]) for s in spans]
                known = set(copied or ())
                more = {(4 if s["value"] in known else 3, s["value_start"], s["end"])
                        for s in spans if s["value"] in known or s["random"]}
                n = [sum(k == own for k, _, _ in base) for own in range(3)]
                out.append({"doc_id": doc, "n_assign": n[0], "n_access": n[1], "n_hex": n[2],
                            "base_sha256": hashlib.sha256(_listed(base).encode()).hexdigest(),
                            "spans": _listed([*base, *more]), "n_live": sum(k == 3 for k, _, _ in more)})
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_live long"
    arrow = arrow_schema(schema)
    return rows.mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """The documents with every credential replaced, other than widely copied examples.

    All columns and rows stay; only texts with credentials change.
    """
    found = candidates(docs, owner)
    marked = (_with_copied(found.where(F.size("spans") > 0), copied_values(found))
              .groupBy("doc_id").agg(F.flatten(F.collect_list(F.coalesce("copied", F.array()))).alias("copied")))
    ids = marked.select(F.col("doc_id").alias("_secret_doc"), F.col("copied").alias("_copied"))
    rows = docs.join(ids, docs["doc_id"].eqNullSafe(F.col("_secret_doc")), "left").drop("_secret_doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            texts = part.column("text").to_pylist()
            for i, copied in enumerate(part.column("_copied").to_pylist()):
                if copied is not None:
                    texts[i] = _redact(texts[i] or "", set(copied))
            at = part.schema.get_field_index("text")
            columns = [pa.array(texts, part.column(at).type) if i == at else c for i, c in enumerate(part.columns)]
            yield pa.RecordBatch.from_arrays(columns[:-1], part.schema.names[:-1])

    return rows.mapInArrow(run, docs.schema)


def _redact(text: str, copied: set[bytes]) -> str:
    out, at = [], 0
    for _, _, end, value in sorted(find_spans(text), key=lambda x: x[3]):
        start = max(at, value)
        if start < end and hashlib.blake2b(text[value:end].encode(), digest_size=16).digest() not in copied:
            out += [text[at:start], REDACTED if value >= at else ""]
            at = end
    return "".join([*out, text[at:]])
