"""Personal-data spans against a plain statement of the patterns.

All addresses, numbers and names in these texts are made up for the tests."""

import hashlib
import random
import re

from dockstats.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and pii.luhn(digits)
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                out.append((m.start(), list(PLAIN).index(kind), f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(out)]


def base(text):
    return [f"{k}:{a}:{b}" for k, a, b, _ in pii.find_spans(text) if k in PLAIN]


def test_random_texts_equal_the_plain_patterns():
    rng = random.Random(5)
    parts = ["1", "23", "255", "4111111111111111", ".", "..", "@", "a", "b-c", "+", "+1", " ", "-", "(", ")", "é", "256", "%"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 24)))
        assert base(text) == plain_spans(text), text


def test_long_runs_end_quickly():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1" * 100_000, "@" * 100_000, "A1" * 100_000):
        pii.find_spans(text)


def test_checksums_and_context():
    good = "Pay by card 4111 1111 1111 1111 or to GB82 WEST 1234 5698 7654 32."
    kinds = {k: s for k, _, _, s in pii.find_spans(good)}
    assert kinds["card"] == 1.0 and "iban" in kinds
    assert pii.find_spans("4111 1111 1111 1112") == []
    assert pii.mask("to a.b@example.com!", pii.find_spans("to a.b@example.com!")) == "to <email>!"


def test_account_numbers_before_capitals():
    for number in ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"):
        for after in ("", " Please pay", " BIC ABCDEF", " A", ", then", " and", " 12 TO GO"):
            text = f"AB12 TO {number}{after}"
            assert pii.mask(text, pii.find_spans(text)) == f"AB12 TO <iban>{after}"
    assert pii.find_spans("DE88370400440532013000 Please") == []
    pii.find_spans("AB12 " * 50_000)


def test_report_over_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "é a@b.cc", None), (3, "é a@b.cc", None), (4, "x" * 50_000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = sorted(map(tuple, pii.pii_report(docs).collect()))
    nothing = hashlib.sha256(b"").hexdigest()
    assert out[0] == (1, 0, 0, 0, 0, nothing, "") and out[1][5] == nothing and len(out) == 5
    assert out[2] == out[3] == (3, 1, 0, 0, 0, hashlib.sha256(b"email:2:8").hexdigest(), "email:2:8")
    assert pii.pii_report(docs.limit(0)).count() == 0
    assert [r.text for r in pii.mask_pii(docs).orderBy("doc_id").collect()][:3] == [None, "", "é <email>"]
