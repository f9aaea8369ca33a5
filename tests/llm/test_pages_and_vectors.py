"""Page text, embedding links and replica audits on small made-up inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from txnscope.llm import embedding_links, html_text, warc_fixity


def test_article_without_its_surroundings(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><header><h1>Site</h1></header><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Title &amp; more</h1><p>First  para<br>line <em>two</em><p>Second&nbsp;one</p>"
        "<aside class='ad'>Buy</aside><form><input>Name</form><section id='comments'><div class='comment'><p>Nice text, thanks!</p></div></section></article><footer>c</footer>"
    )
    rows = [(1, None, page), (2, "u", None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav><p")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Title & more\n\nFirst para line two\n\nSecond one", 2: "", 3: "", 4: ""}


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((600, 16))
    x = np.r_[base, base[:200] + rng.standard_normal((200, 16)) * 0.15, np.repeat(base[:1], 50, 0)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [])]
    got = {r["vec_id"]: r for r in embedding_links.link_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(9000, 9004))


def test_links_between_dense_clumps_count(spark):
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
    centres = np.array([axes[0], 0.93 * axes[0] + np.sqrt(1 - 0.93**2) * axes[1]])
    x = np.repeat(centres, 40, 0) + rng.standard_normal((80, 64)) * 0.0125
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert links.min() > 40
    rows = embedding_links.link_groups(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows} == {i: (n, 0) for i, n in enumerate(links.tolist())}


def test_search_goes_on_until_the_audit_holds(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "ORDERS", 1)
    monkeypatch.setattr(embedding_links, "ROUNDS", 0)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((3000, 64))
    x = np.r_[base, base + rng.standard_normal((3000, 64)) * 0.4]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum() - len(x)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert embedding_links.link_groups(rows).agg(F.sum("n_links")).first()[0] >= 0.97 * links > 0


def test_dense_group_hides_no_lost_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "ORDERS", 1)
    monkeypatch.setattr(embedding_links, "ROUNDS", 0)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((3000, 64))
    x = np.r_[base, base + rng.standard_normal((3000, 64)) * 0.4, rng.standard_normal(64) + rng.standard_normal((700, 64)) * 0.1]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = ((unit @ unit.T >= 0.9).sum(1) - 1)[:6000]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = embedding_links.link_groups(rows).where("vec_id < 6000").agg(F.sum("n_links")).first()[0]
    assert found >= 0.97 * links.sum() > 0


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("html"))
    left = warc_fixity.warc_records(pages)
    flipped = F.when(F.col("record_id").isin(5, 2999), F.lit(b"made-up damage")).otherwise(F.col("record"))
    right = left.where("record_id != 1234").withColumn("record", flipped)
    got = {(r["record_id"], r["status"]) for r in warc_fixity.audit_replicas(left, right).collect()}
    assert got == {(5, "altered"), (2999, "altered"), (1234, "missing")}
    assert {r["status"] for r in warc_fixity.audit_replicas(right, left).collect()} == {"altered", "extra"}
    assert warc_fixity.audit_replicas(left, left).count() == warc_fixity.audit_replicas(left.limit(0), left.limit(0)).count() == 0
