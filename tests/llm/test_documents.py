"""Document operators against plain Python over the same made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargolens.llm import exact_dedup, line_dedup, mixing, packing, sharding, simhash
from cargolens.llm.tables import row_key, take_rows

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups_of(items, linked):
    """Class number of each item under the chained relation ``linked``."""
    group = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_shared_lines_are_dropped(docs):
    rows = docs.collect()
    keys = [[lower_ascii(line.strip(SPACE)) for line in (r.text or "").split("\n")] for r in rows]
    held = Counter(k for ks in keys for k in set(ks) if k)
    expected = Counter()
    for r, ks in zip(rows, keys):
        kept = [line for line, k in zip((r.text or "").split("\n"), ks) if held[k] < 10]
        expected[(r.doc_id, "\n".join(kept), len(ks), len(ks) - len(kept))] += 1
    for batches in (1, 5):
        got = line_dedup.drop_shared_lines(docs, 10, batches=batches)
        assert Counter(map(tuple, got.select("doc.doc_id", "kept_text", "n_lines", "n_dropped").collect())) == expected
    assert any(k[3] for k in expected)


def test_exact_groups_keep_the_largest_id(docs):
    rows = docs.collect()
    same = defaultdict(list)
    for r in rows:
        same[lower_ascii(r.text)].append(r.doc_id)
    found = exact_dedup.exact_duplicates(docs, deliveries=3, buckets=2)
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.digest.hex(), r.kept) for r in found.collect())
    expected = Counter()
    for r in rows:
        ids = same[lower_ascii(r.text)]
        keep = max((i for i in ids if i is not None), default=None)
        expected[(r.doc_id, keep, len(ids), hashlib.sha256(lower_ascii(r.text).encode()).hexdigest(), r.doc_id == keep)] += 1
    assert got == expected
    kept = take_rows(docs, found.where("kept").withColumn("copies", F.lit(1)).dropDuplicates(["row_a", "row_b"]), "doc_id", "text")
    assert kept.columns == docs.columns
    assert kept.count() == len(same)


def test_frequent_lines_settle_before_the_last_batch(spark):
    """A line in two documents of every batch is counted until it reaches the threshold, and then only looked up."""
    runs, settled = line_dedup.LineRuns(spark, 5), []
    for batch in range(8):
        runs.add(spark.createDataFrame([(b"often",), (b"often",), (b"rare %d" % batch,)], "line binary"))
        settled.append(runs.settled.count())
    assert settled == [0, 0, 0, 1, 1, 1, 1, 1]
    assert [r.line for r in runs.finish().collect()] == [b"often"]
    assert sum(run.where("line = 'often'").count() for level in runs.levels for run in level) == 0


def test_digest_index_forgets_deleted_texts(spark):
    def digests(numbers):
        rows = [(bytearray(hashlib.sha256(str(n).encode()).digest()), n, 1) for n in numbers]
        return spark.createDataFrame(rows, "digest binary, keep long, copies long")

    index = exact_dedup.DigestIndex(spark, "long", 2)
    index.add(digests(range(50)))
    index.add(digests(range(40, 3000)))  # overflows the first filters
    assert index.keys.count() == 3000
    index.remove(digests([1, 2, 2, 9999]))
    live = {r.keep: r.live for r in index.seen(digests([0, 1, 2, 3, 2999, 5000])).collect()}
    assert live == {0: True, 1: False, 2: False, 3: True, 2999: True, 5000: False}


def test_cuckoo_filter_overflows_rather_than_losing_marks():
    index = exact_dedup.CuckooFilter.sized(10)
    digests = [hashlib.sha256(bytes([n % 256, n // 256])).digest() for n in range(300)]
    assert not index.add(digests)
    index = exact_dedup._built(digests, 10)
    assert index.has(digests).all()


def naive_fingerprint(text, n):
    words = [w for w in re.split("[ \t-\r]+", lower_ascii(text)) if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    prints = [naive_fingerprint(r.text, 4) for r in rows]
    group = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    least = defaultdict(list)
    for r, g in zip(rows, group):
        least[g].append(r.doc_id)
    least = {g: min((i for i in ids if i is not None), default=None) for g, ids in least.items()}
    expected = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    for blocks in (7, None):
        found = simhash.near_duplicates(docs, blocks=blocks)
        assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found.collect()) == expected
    firsts = found.where("first").dropDuplicates(["row_a", "row_b"])
    assert firsts.count() == len(least)


def test_blocks_grow_with_the_fingerprints():
    assert [simhash.block_count(10 ** n, 4) for n in (0, 6, 8, 9, 10, 11)] == [6, 6, 6, 7, 7, 8]


def test_shards_are_even_gapless_and_grow_into_the_new_one(docs):
    got = sharding.shard_rows(docs, 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    held = np.bincount(sharding.jump_hash(np.arange(80_000) * 7919, 8))
    assert held.min() > 9_000 and held.max() < 11_000


@pytest.mark.parametrize("sizes, weights, expected", [
    ([10, 10, 10], (1, 2, 3), [5, 10, 15]),
    ([100, 1, 10], (1, 2, 3), [78, 3, 30]),
    ([0, 7], (1, 2), [0, 7]),
    ([0], (1,), [0]),
])
def test_source_targets(spark, sizes, weights, expected):
    rows = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows, weights).collect()}
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(expected)


def test_mix_comes_near_its_targets_and_repeats(docs):
    words = mixing.word_count(F.col("text"))
    quality = F.when(F.length("text") > 100, 0.9)
    runs = [sorted(map(str, mixing.mix_sources(docs, words, quality).collect())) for _ in "ab"]
    assert runs[0] == runs[1]
    got = mixing.mix_sources(docs, words, F.lit(1.0)).collect()
    size = Counter()
    for r in docs.collect():
        size[r.source] += len([w for w in re.split("[ \t-\r]+", r.text or "") if w])
    taken, target = Counter(), {}
    for r in got:
        assert r.source_size == size[r.source] and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= max(20, 0.02 * wanted) or size[source] > 30_000


def test_mix_goes_on_after_a_document_that_does_not_fit(spark, monkeypatch):
    """Sources a, c, e, g hold 1000 documents of size 500 and one of 500,000; their target is 400,000."""
    rows = [(i, str(i), s, 500 if s in "aceg" else 1000) for s in "abcdefgh" for i in range(1000)]
    rows += [(1000, "long", s, 500_000) for s in "aceg"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, held long")
    runs = []
    for rows_per_bucket in (5_000, 40):
        monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", rows_per_bucket)
        runs.append(mixing.mix_sources(docs, F.col("held"), F.lit(1.0), weights=(1, 4)).collect())
    assert Counter(runs[0]) == Counter(runs[1])
    taken = Counter()
    for r in runs[0]:
        taken[r.source] += r.copies * r.size
    assert [taken[s] for s in "aceg"] == pytest.approx([400_000] * 4, abs=250)


def test_fill_takes_what_still_fits_in_key_order(spark):
    """Made-up sizes in buckets of 7, each source with a rest of its own."""
    draw = np.random.default_rng(8)
    rests = {"a": 900.0, "b": 35.5, "c": 0.0, None: 100_000.0}
    rows = [(source, i // 7, i % 7 + 1, int(size), rest) for source, rest in rests.items()
            for i, size in enumerate(draw.choice([0, 1, 5, 20, 20, 300], 200))]
    expected = set()
    for source, bucket, nth, size, rest in rows:
        if 0 < size <= rests[source]:
            rests[source] -= size
            expected.add((source, bucket, nth))
    drawn = spark.createDataFrame(rows, "source string, bucket long, nth int, size long, rest double").repartition(3)
    got = mixing._fill(drawn).where("sampled").select("source", "bucket", "nth").collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_buckets_are_even_for_any_quality(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 100)
    weights = [(0.05, 30_000), (0.5, 9_000), (1.0, 1_000)]
    rows = spark.createDataFrame([(weights,)], "weights array<struct<weight: double, rows: long>>").select(
        "weights", F.explode("weights").alias("w")).select(
        "weights", "w.weight", F.explode(F.sequence(F.lit(1), F.col("w.rows"))).alias("id"))
    rows = rows.withColumn("key", -F.log((F.pmod(F.xxhash64("id", "weight"), F.lit(1 << 40)) + 0.5) / float(1 << 40)) / F.col("weight"))
    held = mixing.in_buckets(rows).groupBy("bucket").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    held = held.orderBy("bucket").collect()
    assert len(held) == 400 and max(r.n for r in held) < 200
    assert all(a.high <= b.low for a, b in zip(held, held[1:]))


def test_quality_is_learned_from_labels(spark):
    """Made-up prose, and the same words repeated, in capitals or among symbols."""
    draw = np.random.default_rng(4)
    words = ["amber", "bridge", "copper", "dune", "ember", "forest", "gravel", "harbour"]
    texts = []
    for _ in range(60):
        picked = [words[i] for i in draw.permutation(8)]
        texts += [(" ".join(picked), 1), (" ".join(w.upper() for w in picked), 0), (" ".join(w + "&&&" for w in picked), 0),
                  (" ".join([picked[0]] * 8), 0)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [(None, "x"), (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts)] + [(None, 1), (0, None), (5000, 1)], "doc_id long, quality int")
    quality = mixing.learn_quality(docs, labels)
    got = {r.doc_id: r.quality for r in docs.select("doc_id", quality.alias("quality")).collect()}
    good = [got[i] for i, (_, q) in enumerate(texts) if q]
    assert min(good) > 0.9 and max(got[i] for i, (_, q) in enumerate(texts) if not q) < 0.1
    assert got[999] is not None
    assert docs.select(mixing.learn_quality(docs, labels.limit(0)).alias("q")).distinct().collect()[0].q == 1


def published_jump_hash(key, buckets):
    """One key at a time, with whole numbers of 64 bits."""
    b, j = -1, 0
    while j < buckets:
        b = j
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        j = int((b + 1) * (2.0 ** 31 / ((key >> 33) + 1)))
    return b


def test_jump_hash_matches_the_published_loop():
    keys = [0, 1, -1, 2 ** 63 - 1, -2 ** 63, *np.random.default_rng(2).integers(-2 ** 63, 2 ** 63 - 1, 2000).tolist()]
    for shards in (1, 2, 8, 9, 1000):
        assert sharding.jump_hash(np.array(keys), shards).tolist() == [published_jump_hash(k % 2 ** 64, shards) for k in keys]


def test_written_shards_hold_every_row_once(docs, tmp_path):
    sharding.write_shards(docs, str(tmp_path / "shards"), 4, files_per_shard=2)
    back = docs.sparkSession.read.parquet(str(tmp_path / "shards"))
    placed = {r.doc_id: r.shard for r in sharding.shard_rows(docs, 4).collect()}
    assert Counter(map(str, back.select(*docs.columns).collect())) == Counter(map(str, docs.collect()))
    assert all(r.shard == placed[r.doc_id] for r in back.select("doc_id", "shard").collect())


def test_row_keys_tell_which_column_is_null(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), (None, None), ("a", "a"), ("a", "a")], "text string, source string")
    assert rows.select(*row_key("text", "source")).distinct().count() == 4


def test_special_tokens_in_texts():
    """Made-up texts that hold the end marker between words, spaces and line ends."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(RANKS, "rb") as file:
        encode = packing.TokenBytes(file.read())
    for text in ("a<|endoftext|>b", "a <|endoftext|> b", "a  <|endoftext|>  b\n<|endoftext|>", "<|endoftext|><|endoftext|> x <|endof text|>"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), RANKS, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
    for r in docs.where("doc_id is not null").collect():
        parts = sorted(pieces[r.doc_id], key=lambda p: p.start)
        ids = [i for p in parts for i in p.ids]
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert all(p.doc_tokens == len(ids) for p in parts)
    for parts in sequences.values():
        end = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 2048


def test_differencing_balances_and_rises():
    sizes = [int(x) for x in np.random.default_rng(1).integers(1, 512, 400)]
    held = packing.fill(sizes, 2048)
    assert sorted(i for items in held for i in items) == list(range(400))
    sums = [sum(sizes[i] for i in items) for items in held]
    assert max(sums) <= 2048 and max(sums) - min(sums) < 60
    assert len(packing.fill([6, 6, 6], 10)) == 3
    assert packing.fill([], 10) == []


def test_empty_tables(no_docs):
    words = mixing.word_count(F.col("text"))
    for found in (line_dedup.drop_shared_lines(no_docs), exact_dedup.exact_duplicates(no_docs), simhash.near_duplicates(no_docs),
                  sharding.shard_rows(no_docs, 8), mixing.mix_sources(no_docs, words, F.lit(1.0)),
                  packing.pack_documents(no_docs, RANKS)):
        assert found.count() == 0
