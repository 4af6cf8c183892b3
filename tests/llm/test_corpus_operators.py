"""Corpus operators against brute force, on made-up documents with nulls, repeats, ties and odd columns."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from cobasket.llm import (
    bpe,
    embedding_dedup,
    line_dedup,
    lm_scoring,
    mixing,
    quality_classifier,
    quality_rules,
    queries,
    sharding,
    simhash,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, HASH string"
BLANKS = " \t\n\x0b\f\r"


def made_up_texts() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéßñ字", k=rng.randint(1, 7))) for _ in range(300)]
    shared = " ".join(words[:12])
    rows = []
    for i in range(120):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 5))]
        if i % 4 == 0:
            lines.insert(rng.randint(0, len(lines)), f" \t{shared.upper() if i % 8 else shared}\r")
        rows.append((i, "\n".join(lines), "en", f"s{i % 4}"))
    rows += [(200 + i, rows[5][1], "en", "s1") for i in range(10)]
    rows += [(300, None, None, None), (301, "", "en", None), (302, " \t\n\n ", "de", "s2"), (303, "one two", None, "s9")]
    rows += [(304, "Long " * 50_000 + "end", "en", "s0"), (None, shared, "en", "s0"), (None, rows[7][1], "en", "s0")]
    rows += [rows[3], rows[3], (305, "<|endoftext|> It's 12½ ΣΑΣ é́ x\x1cy 🙂", "en", "s1")]
    return [(*r, len(r[1] or ""), "old", "old") for r in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def collected(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_shared_lines_go_but_for_the_last_document(docs, rows, none):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))

    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)] |= {doc} - {None}
    want = Counter()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        want[doc, "\n".join(kept), len(lines), len(lines) - len(kept), "old"] += 1
    assert collected(line_dedup.drop_shared_lines(docs), "doc_id", "text", "n_lines", "n_dropped", "HASH") == want
    assert line_dedup.drop_shared_lines(none).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, rows, none):
    prints = {r[1]: plain_fingerprint(r[1]) for r in rows}
    group = {p: {p} for p in prints.values()}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                joined = group[a] | group[b]
                group |= {p: joined for p in joined}
    ids = defaultdict(set)
    for doc, text, *_ in rows:
        ids[frozenset(group[prints[text]])] |= {doc} - {None}
    want = Counter()
    for doc, text, *_ in rows:
        own = ids[frozenset(group[prints[text]])]
        want[doc, prints[text] - (prints[text] >> 63 << 64), min(own) if own else None] += 1
    assert collected(simhash.near_duplicates(docs), "doc_id", "fp", "component_id") == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({frozenset(g) for g in group.values()})
    assert simhash.drop_near_duplicates(none).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_fingerprints_within_the_limit_share_a_variant(distance):
    rng, variants = random.Random(distance), simhash.ball(distance)
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, distance)):
            b ^= 1 << bit
        assert {(a & keep) ^ flip for keep, flip in variants} & {(b & keep) ^ flip for keep, flip in variants}


def test_shards_are_even_and_slots_gapless(docs, rows, none):
    plain = docs.where("doc_id <> 304 or doc_id is null")
    for shards in (1, 3, 8):
        found = sharding.shard_documents(plain, shards=shards).select("shard", "slot", "size").toPandas()
        assert len(found) == len(rows) - 1
        sizes = found.groupby("shard")["size"].sum()
        assert len(sizes) == shards and sizes.max() - sizes.min() < 0.5 * sizes.mean()
        for _, own in found.groupby("shard"):
            assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.shard_documents(none, shards=4).count() == 0


def test_mix_meets_its_targets(docs, none):
    found = mixing.mix_sources(docs).toPandas()
    assert (found["copies"] <= 3).all()
    for _, own in found.groupby("source", dropna=False):
        taken = (own["size"] * own["copies"]).sum()
        assert abs(taken - own["target"].iloc[0]) <= own["size"].max() / 2 + 1
    assert collected(mixing.mix_sources(docs), "doc_id", "copies") == Counter(
        (None if d != d else int(d), c) for d, c in zip(found["doc_id"], found["copies"])
    )
    assert mixing.mixed_documents(docs).count() == found["copies"].sum()
    assert mixing.mixed_documents(none).count() == 0


def test_targets_share_the_excess():
    assert mixing.targets([10, 10, 100], [1.0, 3.0, 1.0], 3) == pytest.approx([30.0, 30.0, 60.0])
    assert mixing.targets([0, 0], [1.0, 2.0]) == [0.0, 0.0]


def test_rules_measure_whole_texts(docs, rows, none):
    want = Counter()
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        want[doc, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)] += 1
    judged = quality_rules.apply_rules(docs)
    assert collected(judged, "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words") == want
    assert judged.where("base_failed and kept").count() == 0
    assert quality_rules.apply_rules(none).count() == 0


def test_broken_rule_does_not_follow_the_measured_order(spark, monkeypatch):
    loud = " ".join(f"AB{chr(65 + i)}! !" for i in range(12))
    table = spark.createDataFrame([(1, loud), (2, " ".join(f"word{chr(97 + i)}" for i in range(12)))], "doc_id long, text string")
    found = []
    for turned in (False, True):
        monkeypatch.setattr(quality_rules, "cascade_order", lambda _, checks: sorted(checks, reverse=turned))
        found.append(collected(quality_rules.apply_rules(table), "doc_id", "broken_rule", "kept"))
    assert found[0] == found[1] == Counter([(1, "shouting", False), (2, None, True)])


@pytest.mark.parametrize("cell_rows, sample, copies", [(60, 128, 4), (12, 8, 4), (12, 8, 0)])
def test_linked_embeddings_equal_brute_force(spark, monkeypatch, cell_rows, sample, copies):
    """Cells are split once, over several levels, or not at all."""
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_dedup, "SAMPLE", sample)
    monkeypatch.setattr(embedding_dedup, "MAX_COPIES", copies)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 16)) * rng.choice([0.02, 0.12, 1.0], (400, 1))
    data = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [float("nan")] * 16, 0), (904, data[0][1], None)]
    schema = "vec_id long, embedding array<double>, label int"
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    root = np.arange(400)
    for _ in range(400):
        root = np.minimum(root, np.where(near, root, 400).min(axis=1))
    want = Counter((i, int(near[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(400))
    want.update((i, 0, i, True) for i, *_ in odd)
    found = embedding_dedup.link_embeddings(spark.createDataFrame(data + odd, schema))
    assert collected(found, "vec_id", "n_links", "component_id", "kept") == want
    assert embedding_dedup.link_embeddings(spark.createDataFrame([], schema)).count() == 0


def test_tokens_equal_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    for row in bpe.encode_documents(docs, path).select("text", "token_ids", "decoded").collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == plain.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(none, path).count() == 0


def test_scores_of_odd_documents_are_defined(spark, docs, none):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(100)] + [(None, 1, 1)], "doc_id long, toxic int, quality int")
    for table in (docs, none):
        for known in (labels, labels.limit(0)):
            scores = [
                toxicity.score_toxicity(table, known).select("score"),
                quality_classifier.score_quality(table, known).select("score"),
            ]
            for found in scores:
                assert found.where("score between 0 and 1").count() == table.count()
            found = lm_scoring.score_documents(table, known.where("quality = 1"))
            assert found.where("not isnan(difference) and difference is not null").count() == table.count()


@pytest.mark.parametrize("frequent, range_size", [(0, 500), (50, 1 << 21), (1 << 17, 100)])
def test_language_models_count_all_words_and_pairs_but_the_own(docs, rows, monkeypatch, frequent, range_size):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    monkeypatch.setattr(lm_scoring, "RANGE_SIZE", range_size)
    counts, tokens = (Counter(), Counter()), [0, 0]

    def grams(text: str | None) -> list:
        words = (text or "").encode().split()
        ring = [*words, b""] if words else []
        return ring + list(zip([b"", *words], ring))

    chosen = set(range(0, 120, 3))
    for doc, text, *_ in rows:
        for kind in range(1 + (doc in chosen)):
            counts[kind].update(grams(text))
            tokens[kind] += len(grams(text)) // 2
    want = {}
    for doc, text, *_ in rows:
        held = Counter(grams(text))
        own = list(held.elements())
        background = np.array([(counts[0][g] - held[g] + 1) / (tokens[0] + 1) for g in own])
        elsewhere = np.array([(counts[1][g] - held[g] * (doc in chosen)) / tokens[1] for g in own])
        target = (background + elsewhere) / 2
        sums = [-np.log(p).sum() / (1.5 * len(own)) if own else 0.0 for p in (background, target)]
        want[doc, text] = (len(own) // 2, *sums, sums[1] - sums[0])
    found = lm_scoring.score_documents(docs, docs.where(docs["doc_id"].isin(*chosen))).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(r[:2] for r in rows)
    for r in found:
        scores = (r["n_tokens"], r["background_loss"], r["target_loss"], r["difference"])
        assert scores == pytest.approx(want[r["doc_id"], r["text"]], abs=1e-5)


def test_ranges_of_words_return_one_row_for_each_portion():
    texts = [f"w{i % 7} common w{i % 5} x{i}".encode() for i in range(300)]
    batches = []
    for part in (texts[:200], texts[200:]):
        keys, sizes = lm_scoring.grams(part)
        rows = np.tile(np.repeat(np.arange(len(part)), sizes), 2)
        batches.append(lm_scoring._ranges(np.arange(len(part)) * 2, rows, keys.reshape(-1).view(np.uint64), 1))
    found = lm_scoring._range_losses([1500, 0])(pa.Table.from_batches(batches))
    assert found.num_rows == 2
    sums = [lm_scoring._portion_losses(found.slice(i, 1)).to_pydict() for i in range(2)]
    assert [s["doc"] for s in sums] == [list(range(0, 400, 2)), list(range(0, 200, 2))]
    assert min(sums[0]["background"] + sums[1]["background"]) > 0


def test_target_documents_score_like_others_of_their_kind(spark, data_root):
    found = queries.target_likeness(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")).where("quality = 1 and toxic = 0")
    means = found.join(labels, "doc_id").groupBy("held_out").avg("difference").collect()
    trained, aside = sorted((r["held_out"], r["avg(difference)"]) for r in means)
    assert trained[1] == pytest.approx(aside[1], abs=0.02)


def test_toxic_phrases_count_alike_at_any_place():
    # Made-up phrase: two words that are toxic only to this model.
    model = toxicity.ToxicityModel(np.zeros(toxicity.BUCKETS), 1.0, 0.0)
    model._words = {b"calm": 0.0, b"vile": 3.0, b"toad": 3.0}
    for before in range(7):
        assert model.worst_bag(b"calm " * before + b"vile toad" + b" calm" * 5) == pytest.approx(2.0)
    assert model.worst_bag(b"vile calm") == pytest.approx(1.5)


def test_models_hold_on_documents_set_aside(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")

    def ranked(scored, score, label):
        """Chance that a document of class 1 scores above one of class 0."""
        found = scored.join(labels, "doc_id").where("held_out").select(score, label).toPandas()
        first, ranks = found[label] == 1, found[score].rank()
        return (ranks[first].sum() - first.sum() * (first.sum() + 1) / 2) / (first.sum() * (~first).sum())

    assert ranked(toxicity.score_toxicity(docs, labels), "score", "toxic") > 0.85
    assert ranked(quality_classifier.score_quality(docs, labels), "score", "quality") > 0.95


def test_pipeline_keeps_the_columns_of_documents(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for table in (docs.select("doc_id", "text", "lang", "source", "n_chars"), docs.limit(0)):
        for name, step in corpus_pipeline.STAGES:
            before, table = table.columns, step(spark, table, folder)
            assert name == corpus_pipeline.STAGES[-1][0] or table.columns == before
        assert "token_ids" in table.columns
        table.count()


def test_last_stage_gives_back_the_text(spark, docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id < 20").collect()}
    for row in corpus_pipeline.encode(spark, docs.where("doc_id < 20"), "").collect():
        ids = plain.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["decoded"] == plain.decode(ids, skip_special_tokens=False)


def test_tokens_of_unusual_texts_equal_the_library():
    """Texts of random characters, whole and in many small portions."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, rng = Tokenizer.from_file(path), random.Random(8)
    kinds = ["aab'stDLve .,!'\n", "ABCxyz0189 \t-_/", "éÀßœ¿«²ªİı ÿ¡", "ΣσςΑ é́̇I ", "字かな🙂‍\x1c\x85\xa0　 \x00"]
    texts = ["".join(rng.choices(rng.choice([*kinds, "".join(kinds)]), k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["<|endoftext|>", "a<|startoftext|>B<|EndOfText|> <|endoftext|>", "aaaaaaaaaaa bbbbbbb", "hahahahaha " * 50, "\n"]
    with open(path, encoding="utf-8") as file:
        encoder = bpe.FragmentEncoder(file.read())
    want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])] == want
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "PORTION_BYTES", 20)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])] == want
