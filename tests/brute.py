"""Straightforward single-machine versions of jobs that SQL cannot state.

They read the small test tables with pyarrow and loop over rows in Python,
following the rules as written, so that the Spark jobs can be checked
against an independent implementation.
"""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq

HR_COLUMNS = (
    "enrollee_id", "city", "city_development_index", "gender", "enrolled_university",
    "education_level", "major_discipline", "experience", "company_size", "company_type",
    "last_new_job", "training_hours",
)


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def replay_listing(listing: list[dict]) -> dict[tuple, tuple]:
    """(poll_id, bucket, name) -> (last_modified, emitted), by a sequential replay."""
    distinct = {(r["poll_id"], r["polled_at"], r["bucket"], r["name"], r["last_modified"])
                for r in listing}
    polls: dict[tuple, list] = {}
    for poll_id, polled_at, bucket, name, lm in distinct:
        polls.setdefault((polled_at, poll_id), []).append((bucket, name, lm))
    state: dict[str, tuple] = {}  # bucket -> (T, names at T)
    out = {}
    for (polled_at, poll_id) in sorted(polls):
        emitted_now: dict[str, list] = {}
        for bucket, name, lm in polls[(polled_at, poll_id)]:
            t, names = state.get(bucket, (None, set()))
            ok = t is None or lm > t or (lm == t and name not in names)
            out[(poll_id, bucket, name)] = (lm, ok)
            if ok:
                emitted_now.setdefault(bucket, []).append((lm, name))
        for bucket, items in emitted_now.items():
            t, names = state.get(bucket, (None, set()))
            top = max(lm for lm, _ in items)
            if t is None or top > t:
                state[bucket] = (top, {n for lm, n in items if lm == top})
            else:
                state[bucket] = (t, names | {n for lm, n in items if lm == t})
    return out


def header_of(content: bytes) -> list[str]:
    text = content.decode("utf-8", errors="replace")
    first = text.split("\n", 1)[0].rstrip("\r") if "\n" in text else text.rstrip("\r")
    if first.startswith("\ufeff"):
        first = first[1:]
    if first == "":
        return []
    out = []
    for n in first.split(","):
        out.append(n[1:-1] if len(n) >= 2 and n[0] == '"' and n[-1] == '"' else n)
    return out


def header_status(header: list[str], size: int) -> tuple[str, list, list]:
    want = list(HR_COLUMNS)
    missing = [c for c in want if c not in header]
    extra = [c for c in header if c not in want]
    if size == 0:
        status = "empty"
    elif header == want:
        status = "ok"
    elif len(missing) == len(want):
        status = "other"
    elif missing:
        status = "missing"
    elif extra:
        status = "extra"
    else:
        status = "reordered"
    return status, missing, extra


def parse_hr_object(content: bytes) -> list[tuple[int, list]]:
    """(line_no, twelve values) of one HR CSV object, or [] when not HR."""
    header = header_of(content)
    if any(c not in header for c in HR_COLUMNS):
        return []
    where = {}
    for i, h in enumerate(header):
        where.setdefault(h, i)
    text = content.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    out = []
    lines = io.StringIO(text, newline="")
    reader = csv.reader(lines)
    prev_end = 0
    for rec in reader:
        start, prev_end = prev_end + 1, reader.line_num
        if start == 1 or not rec or (len(rec) == 1 and not rec[0].strip()):
            continue
        vals = []
        for c in HR_COLUMNS:
            i = where[c]
            v = rec[i] if i < len(rec) else None
            vals.append(v if v else None)
        out.append((start, vals))
    return out


def staged(objects: list[dict]) -> list[dict]:
    best: dict[tuple, dict] = {}
    for o in objects:
        k = (o["bucket"], o["name"])
        if k not in best or o["seq"] > best[k]["seq"]:
            best[k] = o
    return list(best.values())
