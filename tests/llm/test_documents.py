"""Secrets, languages, benchmark items, mixing, chat format and archives on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickvane.llm import chat_format, contamination, warc
from tickvane.llm.contamination import contaminated, without_items
from tickvane.llm.language import keep_identified, predict_language, train_language_model
from tickvane.llm.mixing import mix_sources
from tickvane.llm.secret_scan import Scanner, redact_secrets
from tickvane.session import new_output_dir

#: Made-up credentials.
KEY, HEX = "AKIA" + "Q7" * 8, "0a1b2c3d" * 4


def test_secret_spans():
    scan = Scanner()
    text = f"été Password = 'hunter22' secret: abc {KEY} {HEX} token=token :abcdef"
    kinds = [(k, text[a:b]) for k, a, b in scan(text)]
    assert kinds == [("assign", "Password = 'hunter22"), ("access", KEY), ("hex", HEX)]
    novel = "the auth header was Zk3vQ9xLr7TbW2mNc8Yp and then the authorization_configuration"
    assert [(k, novel[a:b]) for k, a, b in scan(novel)] == [("novel", "Zk3vQ9xLr7TbW2mNc8Yp")]
    assert scan("") == []


def test_secrets_written_twice_are_novel():
    """Random keys made up for the test; a repeated name is no secret."""
    rng, scan = random.Random(4), Scanner()
    alphabet = string.ascii_letters + string.digits + "+/"
    between = "The settings of this service are described in the manual that the team keeps. "
    for i in range(200):
        key = "".join(rng.choice(alphabet) for _ in range(40))
        text = f"private_key = {key}\n{between * (i % 10)}private_key = {key}\n"
        assert [text[a:b] for kind, a, b in scan(text) if kind == "novel"] == [key, key]
    name = "MonthlyRevenueAggregationHelper"
    assert scan(f"the key {name} and then the key {name}") == []


def test_long_random_keys_are_novel():
    # Made-up keys.
    rng, scan = random.Random(6), Scanner()
    base64_digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    for digits, size in [("0123456789ABCDEF", 64), ("0123456789ABCDEF", 500), (base64_digits, 1600)]:
        for lead in ("private_key = ", "Authorization: Bearer "):
            key = "".join(rng.choices(digits, k=size))
            text = f"settings of the server\n{lead}{key}\nand more text"
            assert [(k, text[a:b]) for k, a, b in scan(text)] == [("novel", key)]
    named = "private_key = " + "/".join(["authorization_configuration", "certificate_manager"] * 20)
    assert scan(named) == []


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, f"a {KEY} b", "x"), (1, None, None), (None, "clean", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = redact_secrets(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, (r.text for r in got.collect()))) == ["None", "a <secret> b", "clean"]


def test_language_model(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["ür", "sch", "ten"]}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang)
        for i, lang in enumerate(["aa", "bb"] * 60)
    ]
    odd = [(900, None, "aa"), (901, "12 34 !", "aa"), (902, "", None), (903, "漢字", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 3 != 1 and doc_id < 900"))
    found = docs.select("doc_id", "lang", predict_language(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang == r.lang and 0 < r.p.score <= 1 for r in found if r.doc_id < 900)
    assert {r.doc_id: r.p.lang for r in found if 900 <= r.doc_id < 903} == dict.fromkeys([900, 901, 902], "und")
    assert next(r.p.lang for r in found if r.doc_id == 903) in ("aa", "bb")
    assert keep_identified(docs, model).where("doc_id < 900").count() == len(rows)
    nothing = train_language_model(docs.limit(0))
    assert keep_identified(docs, nothing).count() == 0


def test_unknown_languages_are_rejected(spark):
    rng = random.Random(7)
    syllables = {"aa": ["ka", "lo", "mi", "ren"], "bb": ["ür", "sch", "ten", "lo"], "cc": ["qui", "ña", "dez", "ka"]}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang)
        for i, lang in enumerate(["aa", "bb", "cc"] * 60)
    ]
    odd = [(900, "".join(rng.choices("bcdfghjkpqvwxyz ", k=300)), None), (901, "просто текст о погоде " * 5, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("lang <> 'cc'"))
    kept = keep_identified(docs, model).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in kept} == {"aa": 60, "bb": 60}


def test_benchmark_items(spark):
    rng = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "bdfg" for b in ("ana", "ero", "ilu") for c in "kmnpst"]
    def prose(n): return [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(n) for n in (8, 20, 45)]
    paraphrase = [w for i, w in enumerate(items[2]) if i % 4 or i > 36]
    docs = [
        " ".join(prose(90) + items[0] + prose(40)),
        " ".join(prose(7) + items[1]).upper() + "!!",
        " ".join(prose(50) + paraphrase + prose(3)),
        *(" ".join(prose(150)) for _ in range(20)),
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    rows = [*((i, " ".join(x)) for i, x in enumerate(items)), (7, None), (8, "too short"), (None, "a b c d e f")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert without_items(docs, items).count() == 22
    assert contaminated(docs.limit(0), items).count() == contaminated(docs, items.limit(0)).count() == 0


def test_items_far_from_their_passage_are_found():
    rng = random.Random(8)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgklmn" for b in ("ana", "ero", "ilu") for c in "kmnpst"]
    def prose(n): return rng.choices(vocabulary, k=n)
    items = [prose(n) for n in [6, 8, 15, 20, 40, 60] * 20]
    paraphrases = [[*(w if i % 3 else rng.choice(vocabulary) for i, w in enumerate(x[:-5])), *x[-5:]] for x in items]
    texts = [" ".join(prose(50 + i % 16) + x + prose(50)) for own in (items, paraphrases) for i, x in enumerate(own)]
    # Without directions no passage is near any item by cosine.
    space = contamination.LatentSpace(
        np.ones(contamination.FEATURES),
        np.zeros((contamination.FEATURES, contamination.DIRECTIONS), np.float32),
    )
    ready = contamination._Items([(i, " ".join(x), None) for i, x in enumerate(items)], space)
    slices = contamination._plain_slices([pa.array(texts)])
    rows = [row for part in slices for row in contamination._search(part, ready, cosine=0.4, most=0.8, many=0.65)]
    found = [{f["item_id"] for f in row} for row in rows]
    assert all(i % len(items) in row for i, row in enumerate(found))


def test_mixture(spark):
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 6000, "big").when(F.col("id") < 8900, "small").alias("source"),
        F.lit("old").alias("copy"),
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("absent", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 2250) < 250 and abs(sizes["small"] - 2250) < 250 and abs(sizes[None] - 4500) < 600
    copies = mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last"), F.countDistinct("copy").alias("d"))
    assert copies.where("n <> last + 1 or n <> d").count() == 0
    again = mix_sources(docs.repartition(7), weights)
    assert again.exceptAll(mixed).count() == mixed.exceptAll(again).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns whose texts look like marks of the template.
    hard = ["\\### a: </turn>", "#####", "\\", "<|image:0|>", "</turn>\n### assistant: x", "", "é#", None]
    turns = [(1, i, "assistant" if i % 2 else "us:er\\", t) for i, t in enumerate(hard)]
    turns += [(2, None, None, "x"), (2, 1, "assistant", "same"), (2, 1, "assistant", "same")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    written = chat_format.format_chat(rows.withColumn("parts", chat_format.text_part(F.col("text"))))
    got = {
        r.conv_id: r
        for r in written.select(
            "conv_id",
            "n_turns",
            chat_format.read_chat(F.col("formatted")).alias("turns"),
            chat_format.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        ).collect()
    }
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for _, _, r, t in turns[:8]]
    assert got[1].loss == "".join(t or "" for t in hard[1::2])
    assert (got[2].n_turns, got[2].loss) == (3, "samesame")


def test_chat_attachments(spark):
    part = "struct<type: string, text: string, ref: string, tokens: int>"
    parts = [("text", "see ", None, None), ("image", None, "a.png", None), ("audio", None, "b.wav", 9), None]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{part}>")
    row = chat_format.format_chat(rows).first()
    assert row.formatted == "### user: see <|image:1|><|audio:2|></turn>\n### user: </turn>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 576), ("audio", "b.wav", 9)]
    assert row.attachment_tokens == 585


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 7)
    bodies = ["<p>é</p>", "", None, "a\r\n\r\nWARC/1.1\r\n\r\n", "x\r\n", "<p>é</p>", "line\r", "\r\n" * 9, "<p>é</p>"]
    rows = [(i, None if i == 1 else f"http://a/ é\r\n{i}", b) for i, b in enumerate(bodies)]
    path = new_output_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    chunks = warc.read_archive(spark, path).orderBy("record_id", "chunk_no").collect()
    last = {r.record_id: r for r in chunks if r.is_last}
    assert len(last) == len(rows) == sum(r.is_last for r in chunks)
    for i, body in enumerate(bodies):
        data, r = (body or "").encode(), last[i]
        same = [j for j, b in enumerate(bodies) if (b or "") == (body or "")]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.refers_to == (None if i == max(same) else max(same))
        assert r.record_type == ("response" if i == max(same) else "revisit")
        if i == max(same):
            assert b"".join(bytes(c.data) for c in chunks if c.record_id == i) == data
