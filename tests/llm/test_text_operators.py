"""Text operators against brute force, round trips and held-out accuracy.

All rows are made up here, with nulls, empty and long texts, repeated rows and
columns whose names clash with those of the results.
"""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm.contamination import benchmark_hits, contamination_report, without_benchmark_passages
from staylens.llm.elias_fano import EliasFano, encode
from staylens.llm.language_model import LOG_STEP, TrieFile, _share_counts, build_trie, language_model_scores, tokens_of
from staylens.llm.license_notices import license_notices
from staylens.llm.main_text import main_text, simple_tree_matching
from staylens.llm.near_duplicates import near_duplicates, without_near_duplicates
from staylens.llm.nearest_vectors import nearest_vectors
from staylens.llm.packing import packed_documents, plan_slots, training_sequences
from staylens.llm.token_counts import token_counts
from staylens.llm.token_files import token_file_round_trip
from staylens.llm.tokenizing import PieceEncoder, default_tokenizer
from staylens.llm.toxic_passages import maximal_segments, toxicity_report, without_toxic
from staylens.llm.wavelet_matrix import WaveletMatrix, pack

DOCUMENTS = "doc_id long, text string, lang string, score double, n_words string, hits int"


def words(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(5000)}" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(k, t, None, 0.5, "x", 1) for k, t in enumerate(texts)], DOCUMENTS)


ODD_TEXTS = [None, "", "   \n", "one", words(1, 30), words(1, 30), words(2, 30_000), "É 12,5 <|endoftext|> x"]


def test_benchmark_passages_are_found_and_mapped_to_the_text(spark):
    item = words(3, 20)
    texts = [*ODD_TEXTS, f"Before, {item.upper()}! After", " ".join(item.split()[:12]), "short ITEM here"]
    benchmark = spark.createDataFrame(
        [(1, item), (2, "short item"), (3, None), (None, "one")], "item_id long, text string"
    )
    docs = documents(spark, texts)
    for block_chars in (10, 200_000):  # several passes and one
        rows = benchmark_hits(docs, benchmark, "found", block_chars=block_chars).collect()
        found = {r.doc_id: r.found for r in rows}
        assert (found[8].n_words, found[8].n_hit, found[8]["items"]) == (22, 20, ["1"])
        span = found[8].spans[0]
        assert texts[8][span.start : span.end] == item.upper()
        assert found[9].n_hit == 0 and found[10]["items"] == ["2"]
        assert found[3].n_hit == 1 and found[3]["items"] == []
    kept = without_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 3
    assert contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_items_equal_brute_force_with_letters_beyond_ascii(spark):
    import re

    chosen = random.Random(11)
    vocabulary = ["voilà", "хорошо", "Ça", "\x85", "\xa0x", "plain", "12", "été", "over"]
    items = [" ".join(chosen.choices(vocabulary, k=n)) for n in (1, 2, 13, 14, 20, 30)]
    texts = [None, "voilà une phrase", "хорошо!"]
    texts += [" ".join([*chosen.choices(vocabulary, k=20), chosen.choice(items), "end"]) for _ in range(30)]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: word.findall((text or "").translate(lower))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {r.doc_id: r.hits for r in benchmark_hits(documents(spark, texts).drop("hits"), benchmark).collect()}
    for doc, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for k, item in enumerate(map(split, items)):
            for size in {min(len(item), 13)}:
                windows = {tuple(item[x : x + size]) for x in range(len(item) - size + 1)}
                places = [x for x in range(len(own) - size + 1) if tuple(own[x : x + size]) in windows]
                hit |= {y for x in places for y in range(x, x + size)}
                found |= {str(k)} if places else set()
        assert (rows[doc].n_words, rows[doc].n_hit, rows[doc]["items"]) == (len(own), len(hit), sorted(found))


def test_licence_notices_exact_and_misspelt(spark):
    texts = [*ODD_TEXTS, "Under the MIT-License. MIT license!", "the gnu genral public licence", "submit license"]
    rows = {r.doc_id: r for r in license_notices(documents(spark, texts)).collect()}
    assert (rows[8].n_base, rows[8].first_word, rows[8].last_word) == (2, 2, 4)
    assert rows[8].base_labels == rows[8].labels == "mit" and rows[8].score == 1
    assert (rows[9].n_base, rows[9].first_word, rows[9].labels) == (0, None, "gpl")
    assert 0 < rows[9].score < 1
    assert all(rows[k].labels == "" and rows[k].score == 0 for k in (*range(8), 10))


def test_near_duplicates_equal_brute_force(spark):
    base = words(4, 200).split()
    copies = []
    for k in range(40):
        copy = list(base)
        for at in random.Random(k).sample(range(200), k % 8):
            copy[at] = f"edit{k}x{at}"
        copies.append(" ".join(copy))
    texts = [*ODD_TEXTS, *copies, *(words(k, 60) for k in range(100, 120))]
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4) if own else 0)})
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [rows[k].component_id for k in range(len(texts))] == component
    assert [rows[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(component))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_the_pipeline_drops_copies_that_share_four_fifths(spark):
    from corpus_pipeline import drop_near_duplicates

    base = words(9, 204).split()
    copy = [f"edit{k}" if k in (20, 60, 100, 140) else x for k, x in enumerate(base)]  # 180 of 220 shared
    docs = documents(spark, [" ".join(base), " ".join(copy)])
    assert without_near_duplicates(docs, 85).count() == 2
    assert drop_near_duplicates(spark, docs, "").count() == 1


def test_near_duplicates_of_a_variant_are_found_in_a_crowd_of_copies(spark):
    base, copies = words(8, 300).split(), []
    for k in range(300):
        copy = list(base)
        for at in random.Random(k).sample(range(300), 4):
            copy[at] = f"edit{k}x{at}"
        copies.append(copy)
    # Each is near one copy, of which it keeps the edits, but not near the text they come from.
    further = []
    for k in range(60):
        copy = list(copies[k])
        for at in random.Random(k + 1000).sample([x for x in range(300) if copy[x] == base[x]], 4):
            copy[at] = f"more{k}x{at}"
        further.append(copy)
    texts = [" ".join(x) for x in (base, *copies, *further)]
    sets = [{tuple(x[k : k + 5]) for k in range(296)} for x in (base, *copies, *further)]
    near = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    expected = {0}
    while more := {k for k in range(361) if k not in expected and any(near(k, x) for x in expected)}:
        expected |= more
    assert sum(not near(0, k) for k in expected) > 20
    rows = near_duplicates(documents(spark, texts)).where("component_id = 0").collect()
    assert {r.doc_id for r in rows} == expected


def test_slots_are_those_of_best_fit_over_single_pieces():
    chosen = random.Random(5)
    for _ in range(50):
        counts = {chosen.randint(1, 40): chosen.randint(1, 30) for _ in range(12)}
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [k for k, room in enumerate(rooms) if room >= length]
                if not fits:
                    fits = [len(rooms)]
                    rooms.append(40)
                rooms[min(fits, key=rooms.__getitem__)] -= length
        last = max(s.sequence + -(-1 // s.in_each) - 1 for s in plan_slots(counts, 40))
        assert last < len(rooms)


def test_packing_is_gapless_and_whole(spark):
    rows = packed_documents(documents(spark, ODD_TEXTS)).toPandas()
    assert set(rows.doc_id) == set(range(len(ODD_TEXTS)))
    assert packed_documents(documents(spark, [])).count() == 0
    by_document = rows.sort_values("piece").groupby("doc_id")
    assert ((by_document.length.cumsum() - rows.length) == rows.start).all()
    in_order = rows.sort_values(["sequence_id", "offset"])
    filled = in_order.groupby("sequence_id").length
    assert (filled.cumsum() - in_order.length == in_order.offset).all() and filled.sum().max() <= 4096


def test_packing_uses_no_more_sequences_than_best_fit_over_all_pieces(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))
    chosen = random.Random(9)
    texts = [words(k, chosen.randrange(1, 900)) for k in range(300)]
    rows = packed_documents(documents(spark, texts).repartition(7)).toPandas()
    rooms = []
    for length in sorted(rows.length, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= length] or [len(rooms)]
        rooms += [4096] * (fits[0] == len(rooms))
        rooms[min(fits, key=rooms.__getitem__)] -= length
    assert rows.sequence_id.nunique() <= len(rooms)
    for row in rows[rows.piece == 0].head(20).itertuples():
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1][:4096]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_training_sequences_hold_the_documents_tokens(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))
    found = {}
    for row in training_sequences(documents(spark, ODD_TEXTS)).collect():
        tokens = np.frombuffer(row.tokens, "<u2").tolist()
        assert len(tokens) == sum(p.length for p in row.pieces) <= 4096
        for p in row.pieces:
            found[p.doc_id, p.start] = tokens[p.offset : p.offset + p.length]
    for k, text in enumerate(ODD_TEXTS):
        own = [ids for (doc, _), ids in sorted(found.items()) if doc == k]
        assert sum(own, []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_are_the_tokenizers(name):
    import pandas as pd

    with open(default_tokenizer(name), encoding="utf-8") as file:
        pieces = PieceEncoder(file.read())
    texts = [*ODD_TEXTS, "it's  'odd ... a.b,,c 12.5 ́x  ñ ó", "a \r\n b\t c  ", "__x_. ²0 %%%"]
    found = list(pieces.encode(pd.Series(texts)))
    whole = pieces.encode_whole([t or "" for t in texts])
    assert np.concatenate([n for n, _ in found]).tolist() == [len(x) for x in whole]
    assert np.concatenate([ids for _, ids in found]).tolist() == np.concatenate(whole).tolist()


def test_token_counts_come_from_the_cache_once_known(spark, scratch_dir):
    path, cache = default_tokenizer("byte_bpe_50k.json"), f"{scratch_dir}/cache"
    docs = documents(spark, ODD_TEXTS)
    first = {r.doc_id: tuple(r) for r in token_counts(docs, path, cache).collect()}
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in ODD_TEXTS})
    assert {r.doc_id: tuple(r) for r in token_counts(docs, path, cache).collect()} == first
    assert spark.read.parquet(cache).count() == stored
    assert first[0] == (0, 0, 0) and first[4][1:] == first[5][1:]


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    start = 0
    rows = {r.doc_id: r for r in token_file_round_trip(documents(spark, ODD_TEXTS)).collect()}
    for k, text in enumerate(ODD_TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(rows[k]) == (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers_without_unpacking():
    values = np.random.default_rng(1).integers(0, 300, 70_000)
    matrix = WaveletMatrix(np.frombuffer(pack(values, 9), np.uint8))
    assert (matrix.unpack() == values).all()
    places = np.flatnonzero(values == 7)
    assert matrix[69_999] == values[-1]
    assert matrix.count(7, 50_000) == (places < 50_000).sum()
    assert matrix.locate(7, 3) == places[3]


def test_elias_fano_finds_places():
    values = np.sort(np.random.default_rng(2).integers(0, 2**40, 5000).astype(np.uint64))
    sequence = EliasFano(*encode(values))
    asked = np.concatenate([values[:50], values[:50] + np.uint64(1), [np.uint64(2**63)]])
    assert (sequence[np.arange(5000)] == values).all()
    assert (sequence.successor(asked) == np.searchsorted(values, asked)).all()


def test_language_model_beats_single_words_on_held_out_texts(spark):
    chosen = random.Random(6)
    texts = [" ".join(chosen.choice(["red car", "blue sky", "old man"]) for _ in range(20)) for _ in range(100)]
    rows = language_model_scores(documents(spark, [*texts, None, ""])).toPandas()
    held = rows[rows.held_out & (rows.n_tokens > 1)]
    assert len(held) and held.score.sum() > 0.7 * held.base_score.sum()
    assert (rows[rows.doc_id >= 100].n_tokens == 1).all()
    assert language_model_scores(documents(spark, texts).limit(0)).count() == 0


def test_language_model_keeps_pairs_seen_once():
    import pandas as pd

    tokens, _ = tokens_of(pd.Series(["red car", "blue sky"]))
    known = 0
    for _, share in _share_counts(tokens, 1):
        trie = TrieFile(np.frombuffer(build_trie([np.frombuffer(share, np.uint8)])[0], np.uint8))
        for first, second in (tokens[0:2], tokens[3:5]):
            at = trie.find(np.array([first]))
            if at[0] >= 0:
                assert trie.share(at, np.array([second]))[0] == pytest.approx(0.25, rel=0.04)
                known += 1
    assert known == 2


def test_unseen_pairs_get_what_the_seen_ones_leave():
    import pandas as pd

    tokens, _ = tokens_of(pd.Series(["red car"] * 100))
    for _, share in _share_counts(tokens, 1):
        trie = TrieFile(np.frombuffer(build_trie([np.frombuffer(share, np.uint8)])[0], np.uint8))
        at = trie.find(tokens[:1])
        if at[0] >= 0:  # one pair, of which 0.75 of 100 is left to others
            left = 10.0 ** -(float(trie.left[at[0]]) * LOG_STEP)
            assert left == pytest.approx(0.0075, rel=0.01)
            assert left + trie.share(at, tokens[1:2])[0] <= 1


def test_single_word_scores_equal_brute_force(spark):
    import math
    from collections import Counter

    chosen = random.Random(12)
    texts = [None, "", *(" ".join(chosen.choices(["Red", "red", "É", "x,y", "new"], k=12)) for _ in range(60))]
    own = [[*(t or "").lower().replace("É", "é").split(), None] for t in texts]
    own = [[w.replace("é", "É") if w else w for w in x] for x in own]  # only A-Z are lower-cased
    held = [zlib.crc32(str(k).encode()) % 7 == 2 for k in range(len(texts))]
    counts = Counter(w for x, h in zip(own, held, strict=True) if not h for w in x)
    total = sum(counts.values())
    for r in language_model_scores(documents(spark, texts)).collect():
        words_of_it = own[r.doc_id]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words_of_it)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words_of_it), total)
        assert r.n_known == sum(counts[w] > 0 for w in words_of_it)
        assert r.base_score == pytest.approx(expected)


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 8))
    vectors[100:400] = vectors[100]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0")).toPandas()
    for query in range(0, 600, 50):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        away[query] = np.inf
        expected = np.lexsort((np.arange(600), away))[:10]
        own = found[found.query_id == query].sort_values("rank")
        assert own.vec_id.tolist() == expected.tolist()
        assert np.allclose(own.score, away[expected])


def test_segments_are_maximal():
    assert maximal_segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert maximal_segments([-1, 0]) == []


def test_segments_take_time_in_proportion():
    import time

    scores = [1.0, -1.5] * 200_000  # each segment starts lower than the one before
    start = time.process_time()
    assert len(maximal_segments(scores)) == 200_000
    assert time.process_time() - start < 20


def test_toxicity_is_learned_from_other_documents(spark):
    # Made-up insults, in texts that are invented too.
    texts = [f"{words(k, 40)} {'you zorgface and blimphead' if k % 4 == 0 else 'you there'}" for k in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 400")
    held = toxicity_report(docs, labels).where("held_out and doc_id < 400").toPandas()
    assert (held.predicted == (held.doc_id % 4 == 0)).mean() > 0.95
    assert without_toxic(docs, labels).columns == docs.columns
    assert toxicity_report(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_main_text_of_articles_and_of_template_pages(spark):
    article = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a>Menu</a></nav>"
        "<article><h1>Title</h1><p>One &amp; <b>two<br><p>three\n four<form>x</form>"
        "<div class='comments'>No!</div></article><footer>f</footer>"
    )
    plain = "<body><div>Same on all</div><div id=x><p>Own {0}</p><p>More {0}</p></div></body>"
    pages = [(1, "http://a.example/1", article), (2, None, None), (3, "http://c.example", "")]
    pages += [(k, f"http://b.example/{k}", plain.format(k)) for k in range(10, 15)]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r.page_id: (r.text, r.n_chars) for r in rows}
    assert found[1] == ("Title\nOne & two\nthree four", 26)
    assert found[2] == found[3] == ("", 0)
    assert found[12][0] == "Own 12\nMore 12"


def test_template_text_inside_articles_is_left_out(spark):
    article = "<body><article><h1>Title {0}</h1><div>Our magazine</div><p>Own {0}</p></article></body>"
    pages = [(k, f"http://b.example/{k}", article.format(k)) for k in range(10, 18)]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows}[12] == "Title 12\nOwn 12"


def test_what_one_page_or_its_copies_show_is_no_template(spark):
    plain = "<body><div>Same on all</div><div id=x><p>Own {0}</p></div>{1}</body>"
    pages = [(k, "http://b.example/", plain.format(k, "")) for k in range(10, 18)]
    pages.append((20, "http://b.example/", plain.format(20, "<blockquote>Only here</blockquote>")))
    pages += [(k, "http://copies.example/", plain.format(1, "")) for k in range(30, 35)]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r.page_id: r.text for r in rows}
    assert found[12] == "Own 12" and found[20] == "Own 20\nOnly here"
    assert found[30] == found[34] == "Same on all\nOwn 1"


def test_ids_quotes_and_depth_lose_no_text(spark):
    bodies = {
        1: '<h2 id="related-work">Work</h2><section id="search-methods"><p>Methods</p></section>',
        2: "<b>" * 1200 + "deep",
        3: "<p><a title=it's>one</a> two</p><p>isn't three</p>",
        4: '<p>text</p><div class="cookie-banner">Accept</div><div id="comments">No!</div>',
        5: '<p>a <a href="x>y">b</a></p>',
    }
    pages = [(k, f"http://{k}.example/", f"<article>{body}</article>") for k, body in bodies.items()]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {
        1: "Work\nMethods", 2: "deep", 3: "one two\nisn't three", 4: "text", 5: "a b"
    }
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_tree_matching_keeps_order():
    one = [("a", [1, 2]), ("b", []), ("c", [])]
    other = [("a", [1, 2, 3]), ("x", []), ("b", []), ("c", [])]
    assert simple_tree_matching(one, other) == (3, {0: 0, 1: 2, 2: 3})
