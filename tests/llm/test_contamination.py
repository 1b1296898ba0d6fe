"""Benchmark text in documents against looking up every window."""

import hashlib
import random
import re

from dockstats.llm.contamination import contamination_report, may_be_among


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    windows = {}
    for i, t in items:
        w = words(t)
        for s in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[s : s + 13]), set()).add(str(i))
    out = []
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for s in range(len(w) - n + 1):
                if own := windows.get(tuple(w[s : s + n])):
                    hit |= {*range(s, s + n)}
                    found |= own
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((i, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(8)
    text = lambda n: [rng.choice(["The", "of", "É", "é", "Kö", "naïve", "x", "7"]) + rng.choice(["", "", str(rng.randint(0, 40))]) for _ in range(n)]
    parts = [text(n) for n in (3, 12, 13, 14, 40, 40)] + [["a"] * 20]
    items = [(i, " ".join(p)) for i, p in enumerate(parts)] + [(10, None), (11, "?!"), (2, "again " * 15), (12, " ".join(parts[4]))]
    docs = [(100, None), (101, ""), (102, " ,"), (103, "a " * 50), (104, " ".join(parts[5])), (105, " ".join(parts[5]).upper())]
    for i in range(120):
        p = rng.choice(parts)
        a = rng.randint(0, len(p))
        inside = p[a : a + rng.randint(0, 30)] if i % 2 else p
        docs.append((i + 200, ", ".join(text(rng.randint(0, 60)) + inside + text(rng.randint(0, 300)))))
    docs += [docs[-1]]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item long").repartition(4)
    bench = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id long")
    out = contamination_report(frame, bench)
    plain = {r[0]: r for r in brute(docs, items)}
    rows = [tuple(r)[:6] for r in out.collect()]
    assert {r[0]: r for r in rows} == plain and len(rows) >= len(docs)
    assert contamination_report(frame.limit(0), bench).count() == 0
    assert contamination_report(frame, bench.limit(0)).where("n_hit > 0").count() == 0


def test_capital_sigma(spark):
    docs, items = [(1, "ένα Α.Σ. γάμμα δύο"), (2, "ΟΔΟΣ.Α")], [(1, "Α.Σ. γάμμα"), (2, "ΟΔΟΣ")]
    out = contamination_report(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r)[:6] for r in out.collect()) == brute(docs, items)


def test_near_matches(spark):
    item = [f"w{k}" for k in range(24)]
    docs = {
        1: ["x", *item[:12], "new", *item[12:], "y"],
        2: ["x", *item[:12], *item[13:], "y"],
        3: ["x", *item, "y"],
        4: ["x", item[0], *["z"] * 30, item[23]],
    }
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    out = contamination_report(frame, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    closest = {r.doc_id: round(r.closest, 6) for r in out.collect()}
    assert closest == {1: 1, 2: round(23 / 24, 6), 3: 1, 4: 0}


def test_only_texts_with_alignments_are_shuffled(spark):
    docs = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id", "'some words' as text")
    marked = may_be_among(docs, spark.range(0, 20_000, 20).selectExpr("id as doc_id"))
    assert marked.where("not listed and doc_id % 20 = 0").count() == 0
    assert 1000 <= marked.where("listed").count() < 3000 and marked.count() == 20_000
    item = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, item), (2, "other words")], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        out = contamination_report(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id: r.n_hit for r in out.collect()} == {1: 13, 2: 0}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The shuffle before the join takes what the broadcast bitmaps let through.
    assert "BroadcastHashJoin" in plan[plan.index("Exchange hashpartitioning(doc_id") : plan.rindex("Exchange hashpartitioning(doc_id")]
