"""Operators over a whole corpus against brute force on small tables.  Messages are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickertape.llm import cutting_stock, mixing, neighbours, packing, quotations, sharding, similarity_join, tokens

random.seed(8)
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _shingles(text):
    words = (text or "").encode().split()
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def _links(texts):
    sets = list(map(_shingles, texts))
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    root, links = list(range(len(sets))), [0] * len(sets)
    for _ in sets:
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    for i, j in pairs:
        links[i], links[j] = links[i] + 1, links[j] + 1
    return list(zip(root, links))


@pytest.mark.parametrize("block", [2_000_000, 400])
def test_similar_documents_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK_RUNS", block)
    texts = []
    for _ in range(12):
        words = [str(random.randint(0, 999)) for _ in range(100)]
        for _ in range(8):
            texts.append(" ".join(w if random.random() > 0.01 else "x" for w in words))
    texts += [None, "", " \n", "one", "one", "one two", texts[0], texts[0]]
    got = similarity_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.class_id, r.n_links) for r in got] == _links(texts)


def test_one_document_of_each_class_stays_also_with_repeated_ids(spark):
    long = " ".join(map(str, range(50)))
    rows = [(1, long), (2, long), (2, long), (3, "a b c d e f"), (3, "g h i"), (3, "g h i"), (4, None), (None, long)]
    kept = similarity_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept) == [(1, long), (3, "a b c d e f"), (3, "g h i"), (4, "")]


def test_near_copies_are_linked_once_also_without_or_with_repeated_ids(spark):
    words = [str(i) for i in range(100)]
    text, near, other = (" ".join([*words[:99], last]) for last in ("a", "b", "c"))
    rows = [(None, text), (None, near), (7, other), (7, other), (7, other)]
    for some in (rows, rows[:2], [(7, text), (7, near)]):
        table = spark.createDataFrame(some, "doc_id long, text string")
        assert [r.n_links for r in similarity_join.similar_documents(table).collect()] == [len(some) - 1] * len(some)
        assert [r.doc_id for r in similarity_join.one_of_each(table).collect()] == [some[-1][0]]


def test_shards_are_contiguous_balanced_and_whole(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").repartition(7)
    rows = sharding.balanced_shards(sharding.row_sizes(docs), 40).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == docs.count() and abs(sizes - sizes.mean()).max() <= rows["size"].max()
    assert (rows.sort_values(["shard", "slot"]).groupby("shard").slot.apply(lambda s: (s.to_numpy() == np.arange(len(s))).all())).all()
    assert sharding.balanced_shards(sharding.row_sizes(docs.limit(0))).count() == 0


def test_budget_is_met_as_well_as_any_choice_of_the_rest_can():
    for _ in range(200):
        lengths = np.unique(np.random.default_rng(random.randint(0, 10**9)).integers(0, 60, 12))
        counts = np.array([random.randint(1, 9) for _ in lengths])
        budget = random.randint(0, int(lengths @ counts))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and budget - lengths.max() <= lengths @ taken <= budget


def test_mix_is_near_its_targets_and_repeatable(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source", "text")
    docs = docs.union(spark.createDataFrame([(None, None, "a b c"), (5, None, None)], docs.schema))

    def run(table):
        sized = mixing.word_counts(mixing.with_order(table)).checkpoint()
        selected, sources = mixing.selection(sized)
        return mixing.with_copies(sized, selected).toPandas(), {r.source: r.target for r in sources.collect()}

    (one, targets), (two, _) = run(docs), run(docs.repartition(5))
    assert len(one) == docs.count() and set(one.copies) <= {0, 1, 2}
    for source, rows in one.groupby("source", dropna=False):
        target = targets[None if source != source or source is None else source]
        assert abs((rows["size"] * rows.copies).sum() - target) <= 0.01 * target + 5
    assert one.set_index("order").copies.sort_index().to_dict() == two.set_index("order").copies.sort_index().to_dict()


def test_targets_stop_at_twice_a_source():
    assert mixing.budgets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": pytest.approx(590 / 3 if 590 / 3 < 200 else 200), None: pytest.approx(295 / 3)}
    assert mixing.budgets({}) == {}


def test_patterns_place_every_piece_once():
    for capacity in (100, 4096):
        sizes = packing.size_classes(capacity)
        counts = np.random.default_rng(capacity).integers(0, 50, len(sizes))
        chosen = cutting_stock.cut_patterns(sizes, counts, capacity)
        assert all(pattern @ sizes <= capacity for pattern, _ in chosen)
        assert (sum(pattern * times for pattern, times in chosen) == counts).all()
        assert sum(times for _, times in chosen) <= 1.15 * np.ceil(sizes @ counts / capacity)


def test_packed_pieces_hold_the_ids_of_every_text(spark, small_dir):
    from tokenizers import Tokenizer

    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(150).collect()]
    texts += [None, "", "It's <|endoftext|> X<|ENDOFTEXT|>", "the, THE. ÉÀ été ΣΑΣ İ a b 12,3", "word " * 20_000]
    rows = packing.pack(packing.pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER)).toPandas()
    tokenizer, pieces = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for row in rows.sort_values("start").itertuples():
        pieces[row.doc_id].append(row)
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for piece in pieces[i]:
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 4096


def test_a_word_is_encoded_once_whatever_its_case_and_the_signs_around_it():
    encoder = tokens.WordEncoder(TOKENIZER)
    list(encoder.encode(pa.array(["École, ÉCOLE. (école)", None, "école12! ECOLE"])))
    assert set(encoder.known) == {"", "école", "ecole", ",", ".", "(", ")", "1", "2", "!"}


def test_every_character_gets_the_ids_of_the_vocabulary():
    encoder = tokens.WordEncoder(TOKENIZER)
    # Made-up texts: each character alone, doubled, and between letters, digits and signs.
    texts = [f"x{c}y {c} 1{c}2 .{c}, {c}{c} A{c}" for c in map(chr, [*range(1, 0x3100), 0xAC00, 0xFF21, 0x1F600])]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.full.encode(text, add_special_tokens=False).ids, text


def test_nearest_vectors_are_found_with_and_without_equal_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 20)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 20), (9040, [float("nan")] * 20), (9060, [None] * 20)]
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert sorted(got) == list(range(0, 3000, 20)) and all(len(found) == 20 for found in got.values())
    assert np.mean([len(set(got[q]) & set(np.argsort(-scores[q], kind="stable")[:20])) / 20 for q in got]) >= 0.9
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_conversations_are_found_from_quotations(spark):
    rows = [(1, "Hello  there\nall"), (2, "Fine.\n\nOn Monday A wrote:\n> hello there all"), (3, "Ok\n>Fine.\n> > Hello there\n>> all"),
            (4, "Trimmed\n> Ok"), (5, "> unknown words"), (6, None), (7, ""), (8, "Hello there all")]
    got = quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).orderBy("message_id").collect()
    assert [(r.reply_to, r.conversation_id, r.depth) for r in got] == [
        (None, 1, 0), (1, 1, 1), (2, 1, 2), (3, 1, 3), (None, 5, 0), (None, 6, 0), (None, 7, 0), (None, 8, 0)]
    assert got[1].own_text == "Fine."


def test_parts_of_messages_and_older_originals_are_found(spark):
    long = "Dear all,\n\nThe parcel came on Tuesday,\nbut its lid was open.\n\nShall we send it back?"
    rows = [(1, long), (2, "Dear all,\n\nLunch is at noon."),
            (3, "Yes.\n> Shall we send it back?"),  # one paragraph
            (4, "Oh.\n> but its lid was open."),  # one line of a paragraph
            (5, "Why?\n> Nobody kept this answer.\n> > The parcel came on Tuesday, but its lid was open."),  # the direct original is missing
            (6, "Where?\n> Dear all,\n>\n> Lunch is at noon."),
            (7, "Who?\n> Dear all,\n>\n> Here is something that nobody here has ever written.")]
    rows += [(i, f"ok\n> question {i}") for i in range(100, 180)] + [(i + 100, f"thanks\n> ok\n> > question {i}") for i in range(100, 180)]
    rows += [(i + 200, f"bye\n> lost {i}\n> > ok\n> > > question {i}") for i in range(100, 180)]  # a frequent word, told apart by what it answers
    got = {r.message_id: r.reply_to for r in quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [got[i] for i in range(1, 8)] == [None, None, 1, 1, 1, 2, None]
    assert all(got[i] is None and got[i + 100] == i and got[i + 200] == i for i in range(100, 180))
