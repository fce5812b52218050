"""All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from corpus import documents, odd_rows
from fathom.llm.secrets import KINDS, secret_spans

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
PARTS = ["password", "PassWd", "secret", "token", "api_key", "apikey", "'", '"', " ", "=", ":", "abc", "x1/+_.", "é",
         "𝒳", "\n", "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Z" * 15, "0a1b2c3d" * 3, "deadbeef", "0123456789abcdef0123456"]


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_base_spans_as_by_plain_search(spark):
    rng = random.Random(8)
    rows = odd_rows() + [(i, "".join(rng.choices(PARTS, k=rng.randrange(25))), "en", "a") for i in range(10, 1500)]
    got = secret_spans(documents(spark, rows)).collect()
    owned = KINDS.index("owned")
    assert sorted(((r.doc_id, [(s.start, s.kind, s.end) for s in r.spans if s.kind != owned]) for r in got), key=str) \
        == sorted(((i, base_spans(text or "")) for i, text, *_ in rows), key=str)
    assert secret_spans(documents(spark, [])).collect() == []


def test_owners_tell_credentials_from_copied_examples(spark):
    example, live = "EXAMPLE0key0FROM0the0MANUAL", "Zq81LmPw07TtXc55NvBd"
    rows = [(i, f"see {example} here", "en", f"owner{i % 9}") for i in range(400)]
    rows += [(1000, f"run with {live} now", "en", "owner1"), (1001, f"and {live}", "en", "owner1"),
             (1002, f"token = {example}", "en", None), (1003, "onlylettersandnothingelse", "en", "owner2")]
    got = {r.doc_id: r for r in secret_spans(documents(spark, rows)).collect()}
    assert [(s.start, KINDS[s.kind], s.end) for s in got[1000].spans] == [(9, "owned", 29)]
    assert [KINDS[s.kind] for s in got[1001].spans] == ["owned"]
    assert all(not got[i].spans and len(got[i].examples) == 1 for i in range(400))
    assert [KINDS[s.kind] for s in got[1002].spans] == ["assign"] and got[1002].examples == [got[1002].spans[0].value]
    assert not got[1003].spans


def test_a_text_with_very_many_secrets(spark):
    rng = random.Random(9)
    text = " ".join(f"{rng.getrandbits(96):024x}" for _ in range(100_000))
    rows = [(i, text, "en", f"owner{i}") for i in range(6)]
    begin = time.monotonic()
    got = secret_spans(documents(spark, rows)).collect()
    assert time.monotonic() - begin < 60
    for row in got:
        assert [(s.start, s.kind, s.end) for s in row.spans] == base_spans(text) and all(s.copied for s in row.spans)
