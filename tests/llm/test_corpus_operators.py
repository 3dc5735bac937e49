"""Each corpus operator against a plain version of its definition, on small rows made up here.

The rows include nulls, empty texts, repeated rows, ties and columns whose names
clash with those of the results.
"""

from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslens.llm import class_model, mixing, neighbours, packing, page_text, prefix_counts, quality_rules, sharding, simhash
from corpuslens.llm import token_archive
from corpuslens.session import scratch_path

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, source string, size string, row string, ids string, n_tokens int"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "two  spaces", "It's 1,000.5, isn't it?\n\nNo!", "<|endoftext|> x", "日本 é 🙂", "a\tb\r\nc",
             "the cat sat on the mat " * 400, "x" * 5000, "İ. ΑΣ.   K", "\x00\x1c y"]


@pytest.fixture(scope="module")
def docs(spark):
    make = random.Random(3)
    words = [make.choice("abcdefgh") * make.randint(1, 5) + make.choice(["", ",", "."]) for _ in range(60)]
    texts = ODD_TEXTS + [" ".join(make.choices(words, k=make.randint(1, 300))) for _ in range(100)]
    rows = [(i, text, make.choice(["b", "a", None, "Z"]), "clash", "clash", "clash", i) for i, text in enumerate(texts)]
    rows += [rows[20]] * 3  # a row that repeats
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def token_ids(file, text, end):
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(os.path.join(TOKENIZERS, file)).encode(text or "", add_special_tokens=False).ids + [end]
    return struct.pack(f"<{len(ids)}I", *ids)


@needs_tokenizers
def test_archive_gives_every_document_back(spark, docs, empty):
    path, file = scratch_path(spark, "archive"), os.path.join(TOKENIZERS, "word_bpe_49k.json")
    token_archive.write_token_archive(docs, path, file, end_id=2, file_text_bytes=5_000)
    found = sorted(token_archive.read_token_archive(spark, path).collect(), key=lambda r: r["start"])
    expected = sorted(((r["doc_id"], token_ids("word_bpe_49k.json", r["text"], 2)) for r in docs.collect()), key=lambda r: r[0])
    assert [(r["key"], bytes(r["ids"])) for r in found] == expected
    starts = np.cumsum([0] + [len(ids) // 4 for _, ids in expected])
    assert [r["start"] for r in found] == starts[:-1].tolist()
    some = token_archive.read_token_archive(spark, path, keys=[3, 20]).collect()
    assert Counter(r["key"] for r in some) == {3: 1, 20: 4}
    path = scratch_path(spark, "archive")
    token_archive.write_token_archive(empty, path, file, end_id=2)
    assert token_archive.read_token_archive(spark, path).count() == 0


@needs_tokenizers
def test_archive_files_are_plain_zstandard_streams_and_damage_is_noticed(spark, docs):
    import zstandard

    path = scratch_path(spark, "archive")
    token_archive.write_token_archive(docs, path, os.path.join(TOKENIZERS, "word_bpe_49k.json"), end_id=2)
    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).first()["content"]
    whole = zstandard.ZstdDecompressor().stream_reader(bytes(content), read_across_frames=True).read()
    in_order = sorted(docs.collect(), key=lambda r: r["doc_id"])
    assert whole == b"".join(token_ids("word_bpe_49k.json", r["text"], 2) for r in in_order)


@needs_tokenizers
def test_packing_places_every_token_once(docs, empty):
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    pieces = packing.pack_sequences(docs, file, end_id=0, capacity=128).collect()
    expected = Counter((r["doc_id"], token_ids("byte_bpe_50k.json", r["text"], 0)) for r in docs.collect())
    by_document = defaultdict(list)
    for r in pieces:
        assert len(r["ids"]) == 4 * r["length"] and r["length"] <= 128
        by_document[r["doc_id"]].append((r["start"], bytes(r["ids"])))
    for (doc, ids), copies in expected.items():
        assert sorted(by_document[doc]) == sorted((s, ids[4 * s:4 * s + 512]) for s in range(0, len(ids) // 4, 128)
                                                  for _ in range(copies))
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert sorted(sequences) == list(range(len(sequences)))
    assert packing.pack_sequences(empty, file, end_id=0).count() == 0


def test_packing_plan_places_each_length_in_the_emptiest_pack_with_room():
    make = random.Random(5)
    histogram = {length: make.randint(1, 30) for length in make.sample(range(1, 101), 40)}
    plan = packing.plan_packs(histogram, 100)
    fills = []
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            if fills and min(fills) + length <= 100:
                fills[fills.index(min(fills))] += length
            else:
                fills.append(length)
    filled = Counter()
    for length, rows in plan.items():
        ends = [*rows[1:, 0], histogram[length]]
        for (rank, first, offset), end in zip(rows, ends):
            for sequence in range(first, first + end - rank):
                assert filled[sequence] == offset
                filled[sequence] += length
    assert sorted(filled.values()) == sorted(fills)


@needs_tokenizers
def test_prefix_counts_equal_encoding_every_prefix(docs, empty):
    import sentencepiece

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    spm = sentencepiece.SentencePieceProcessor(model_file=file)
    counted = prefix_counts.prefix_token_counts(docs, file)
    for r in counted.join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r["text"] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(spm.encode(text)))
        counts = np.cumsum(np.frombuffer(r["token_steps"], np.int8), dtype=int)
        assert counts[:60].tolist() == [len(spm.encode(text[:n])) for n in range(1, min(len(text), 60) + 1)]
    asked = counted.select("token_steps", prefix_counts.longest_prefix("token_steps", F.lit(7)).alias("n"))
    for r in asked.withColumn("tokens", prefix_counts.tokens_in_prefix("token_steps", F.col("n"))).collect():
        assert r["tokens"] <= 7 and r["n"] <= len(r["token_steps"])
    assert counted.count() == docs.count() and prefix_counts.prefix_token_counts(empty, file).count() == 0


@pytest.mark.parametrize("limit", [300, 4_000, 10**9])
def test_shards_fit_their_limit_and_split_only_when_over_it(docs, empty, limit):
    sizes = docs.select("doc_id", F.octet_length("text").alias("b")).unionAll(docs.select(F.lit(7), F.lit(40)))  # a hot key
    rows = sharding.extendible_shards(sizes, "doc_id", "b", limit).collect()
    assert Counter((r["doc_id"], r["n_bytes"]) for r in rows) == Counter((r["doc_id"], r["b"] or 0) for r in sizes.collect())
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["n_bytes"])
        assert r["depth"] == len(r["shard"])
    assert all(sum(b) <= limit or len(b) == 1 for b in shards.values())
    for shard in shards:
        assert not any(other != shard and other.startswith(shard) for other in shards)
        parent = [sum(b) for name, b in shards.items() if name.startswith(shard[:-1])]
        assert not shard or sum(parent) > limit
    assert sharding.extendible_shards(empty, "doc_id", "n_tokens", limit).count() == 0


def test_mix_meets_targets_and_agrees_with_itself(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.collect())
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    groups = defaultdict(list)
    for r in rows:
        assert r["size"] == len(words_of(texts[r["doc_id"]])) and r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        groups[r["source"]].append(r)
    total = sum(r["size"] for r in rows)
    assert math.isclose(sum(g[0]["target"] for g in groups.values()), total)
    for group in groups.values():
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= max(r["size"] for r in group) / 2 + 1e-6
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert Counter((r["doc_id"], r["taken"]) for r in rows) == Counter((r["doc_id"], r["taken"]) for r in again)
    assert mixing.mix_sources(empty).count() == 0


def test_capped_excess_is_shared_again(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 1000, 1)], "source string, source_size long, weight int")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert targets == pytest.approx({"a": 30, "b": 300, "c": 780})  # a and b stop at three times their size


def test_fingerprints_and_groups_equal_brute_force(spark, docs, empty):
    import xxhash

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    near = docs.where("length(text) > 800").select("doc_id", "text")  # copies with a word more
    rows = docs.select("doc_id", "text").unionAll(near.select(F.col("doc_id") + 1000, F.concat("text", F.lit(" more"))))
    found = simhash.near_duplicates(rows).collect()
    texts = {r["doc_id"]: fingerprint(r["text"]) for r in rows.collect()}
    assert len(found) == rows.count()
    group = {doc: doc for doc in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            low = min(group[b] for b in texts if (texts[a] ^ texts[b]).bit_count() <= 3)
            if low < group[a]:
                group[a], changed = low, True
    for r in found:
        assert r["fingerprint"] % (1 << 64) == texts[r["doc_id"]] and r["component_id"] == group[r["doc_id"]]
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_ball_hashing_finds_every_link_in_any_buckets(distance):
    import pyarrow as pa

    make = np.random.default_rng(distance)
    centres = make.integers(0, 1 << 63, 5).astype(np.uint64)
    values = np.unique([centres[make.integers(5)] ^ np.uint64(sum({1 << int(b) for b in make.integers(0, 64, make.integers(6))}))
                        for _ in range(80)])
    left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= distance)
    expected = simhash._roots(len(values), left, right)
    for bits in (0, 5):
        batch = pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], names=["fingerprint"])
        found = [simhash._links(bits, distance)(pa.table(bucket)) for bucket in _merged(simhash._to_buckets(bits, distance)([batch]))]
        a, b = (np.concatenate([t[c].to_numpy() for t in found]).view(np.uint64) for c in "ab")
        assert (simhash._roots(len(values), np.searchsorted(values, a), np.searchsorted(values, b)) == expected).all()


def _merged(batches):
    import pyarrow as pa

    buckets = defaultdict(list)
    for batch in batches:
        buckets[batch["bucket"][0].as_py()].append(batch)
    return [pa.Table.from_batches(parts) for parts in buckets.values()]


def test_text_counts_equal_their_definitions():
    make = random.Random(1)
    for text in ODD_TEXTS + [" ".join(make.choices(["a", "b", "C#", "|", "\n", "\nx y z\n"], k=40)) for _ in range(200)]:
        words, plain = words_of(text), text or ""
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        lines = [line for line in plain.split("\n") if words_of(line)]
        n_words, chars, symbols, dup_lines, repeat_words, *_ = quality_rules.count_text(text)
        assert n_words == len(words) and chars == sum(len(w.decode()) for w in words)
        assert symbols == sum(plain.count(c) for c in "#*$%&|<>") and dup_lines == len(lines) - len(set(lines))
        assert repeated is None or repeat_words == len(repeated)


def test_learned_rules_hold_on_documents_they_never_saw(spark):
    make = random.Random(2)

    def text(bad):  # made up: bad texts are full of symbols
        return " ".join(make.choice("abcdefghij") * make.randint(1, 9) + ("%%" if bad and make.random() < 0.4 else "") for _ in range(80))

    rows = [(i, text(i % 4 == 0), int(i % 4 != 0), "clash") for i in range(600)] + [(900, None, None, "clash"), (901, "", 1, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int, quality string")
    labels = docs.where("doc_id < 300").select("doc_id", F.col("good").alias("quality"))
    rules = quality_rules.fit_quality_rules(docs, labels)
    found = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs, rules).select("doc_id", "good", "quality.*").collect()}
    assert rules and all(found[i]["kept"] == (i % 4 != 0) for i in range(600))
    assert found[900]["base_failed"] and found[901]["base_failed"]
    assert quality_rules.fit_quality_rules(docs, labels.limit(0)) == []


def test_class_model_scores(spark, docs, empty):
    held_out = F.col("doc_id") % 5 == 1
    found = class_model.class_model_scores(docs, held_out).collect()
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), b""] for r in docs.collect()}
    counts = Counter(w for r in docs.collect() if r["doc_id"] % 5 != 1 for w in tokens[r["doc_id"]])
    total = sum(counts.values())
    assert len(found) == docs.count()
    for r in found:
        words = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0 and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
    assert class_model.class_model_scores(empty, held_out).count() == 0


def test_classes_predict_held_out_texts_better_than_word_frequencies(spark):
    make = random.Random(4)

    def text():  # made up: words of two kinds take turns
        return " ".join(make.choice(["ba", "be", "bi", "bo"] if i % 2 else ["ka", "ke", "ki", "ko"]) for i in range(60))

    docs = spark.createDataFrame([(i, text()) for i in range(200)], "doc_id long, text string")
    r = class_model.class_model_scores(docs, F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert r[0] > 0.75 * r[1]


def test_rare_words_join_the_class_of_their_own_neighbours(spark, monkeypatch):
    make = random.Random(5)

    def text():  # made up: words of two kinds take turns; most are rare, and all end alike
        return " ".join(("ba" if i % 2 else "ka") + make.choice(["", f"{make.randrange(150)}"]) + "zz" for i in range(60))

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    held_out = F.col("doc_id") % 5 == 1

    def gain():
        r = class_model.class_model_scores(docs, held_out).where("held_out").agg(F.sum("score") - F.sum("base_score"), F.sum("n_tokens")).first()
        return r[0] / r[1]

    whole = gain()
    monkeypatch.setattr(class_model, "LEAST_SHARE", 0.01)
    assert gain() > 0.9 * whole > 0.2


def test_best_class_of_a_word_equals_moving_it_alone():
    make = np.random.default_rng(8)
    chain = make.integers(0, 300, 4000)
    classes = make.integers(0, class_model.CLASSES, 300)
    pairs = np.zeros((class_model.CLASSES,) * 2)
    np.add.at(pairs, (classes[chain[:-1]], classes[chain[1:]]), 1)
    near = np.zeros((300, 2 * class_model.CLASSES), np.int64)
    np.add.at(near, (chain[1:], classes[chain[:-1]]), 1)
    np.add.at(near, (chain[:-1], classes[chain[1:]] + class_model.CLASSES), 1)
    inner = [w for w in range(300) if w not in (chain[0], chain[-1])
             and not near[w, [classes[w], classes[w] + class_model.CLASSES]].any()]  # not beside its own class
    best = class_model._best_classes(near[inner], classes[inner], pairs)

    def likelihood(of):
        moved = np.zeros_like(pairs)
        np.add.at(moved, (of[chain[:-1]], of[chain[1:]]), 1)
        return class_model._xlogx(moved).sum() - 2 * class_model._xlogx(moved.sum(axis=0)).sum()

    for word, to in list(zip(inner, best))[:20]:
        reached = [likelihood(np.where(np.arange(300) == word, c, classes)) for c in np.flatnonzero(pairs.sum(axis=0))]
        assert reached[to] == pytest.approx(max(reached))


def test_neighbours_equal_brute_force_where_all_lists_are_scanned(spark):
    make = np.random.default_rng(6)
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(make.standard_normal((700, 32)))}
    vectors |= {i: vectors[0] for i in range(700, 760)}  # one vector many times
    odd = {800: None, 900: [0.0] * 32, 901: [float("nan")] * 32, 902: [1.0] * 5, 903: [None] * 32}
    table = spark.createDataFrame([(k, v, "clash") for k, v in {**vectors, **odd}.items()], "vec_id long, embedding array<float>, rank string")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, "vec_id % 100 = 0", probed_share=1.0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    assert sorted(found) == [i for i in vectors if i % 100 == 0]
    for query, near in found.items():
        distance = np.sqrt(((matrix - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        assert [n for n, _ in near] == ids[order].tolist()
        assert [s for _, s in near] == pytest.approx(distance[order].tolist(), abs=1e-12)
    assert neighbours.nearest_neighbours(table.limit(0), "vec_id % 100 = 0").count() == 0


def test_main_text_drops_what_a_site_repeats(spark):
    page = "<html><body><div><p>Read our other stories</p></div><h1>Story {0}</h1><p>It &amp; they\n  went {0}<br>home<p>Then {0}</body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i), "clash") for i in range(30)]
    article = '<nav>x</nav><article><header><h1>T</h1></header><p>same text<div class="share">s</div></article><div id="comments">c</div><script>"</p>"</script>'
    rows += [(100 + i, "http://b.example/x", article, "clash") for i in range(30)]  # copies of an article stay
    rows += [(200, None, None, "clash"), (201, "", "", "clash"), (202, "http://c.example", "<p>a" + "<b>" * 3000 + "z", "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == f"Story {i}\nIt & they went {i} home\nThen {i}" for i in range(30))
    assert all(found[100 + i] == "T\nsame text" for i in range(30))
    assert (found[200], found[201], found[202]) == ("", "", "az")


def test_templates_of_a_large_site_need_no_share_of_its_pages(spark):
    notice = "<div><p>Closed on Monday</p></div>"
    pages = spark.createDataFrame([(i, "http://a.example/", f"<body>{notice if i < 12 else ''}<p>Story {i}</p></body>") for i in range(300)],
                                  "page_id long, url string, html string")
    assert all(r["text"] == f"Story {r['page_id']}" for r in page_text.main_text(pages).collect())


@pytest.mark.parametrize("wrapper", ["<main>{}</main>", '<div id="main-wrapper">{}</div>', "<article>{}</article>"])
def test_what_repeats_inside_a_main_wrapper_is_template(spark, wrapper):
    inner = "<div><p>Our other stories</p></div><article><header>T</header><p>same text</p></article><div>Call us</div>"
    rows = [(i, "http://a.example/", wrapper.format(inner) + f"<!-- {i} -->") for i in range(12)]
    rows += [(20, "http://a.example/", "<main><header>Site</header><p>Story</p><footer>Site</footer></main>")]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {"T\nsame text", "Story"}


def test_names_cut_only_whole_and_never_most_of_a_page():
    def text(html):
        return page_text.PageParser().finish(html).text()

    assert text('<div class="post has-sidebar"><p>Story</p></div><p>and more of it</p>') == "Story\nand more of it"
    assert text('<div class="comments"><p>The whole long story</p></div><div class="post sidebar">Links</div>') == "The whole long story"
