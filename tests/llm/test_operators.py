"""The corpus operators against plain recomputation, on small made-up rows."""

import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from beatlake.llm import bpe, contamination, language, near_duplicates, neighbours, personal_data, quality, repeated_bytes, similar_passages, url_rules

DOCUMENTS = "doc_id bigint, text string, id string, words int"


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiou lmnrst", k=rng.randint(2, 8))).replace(" ", "é") for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near-copies, a shared passage, repeated rows, nulls, an empty and a long text; two columns only clash by name."""
    base, passage = prose(1, 300), prose(2, 70)
    near = base.split()
    near[150] = "changed"
    texts = [base, " ".join(near), base, prose(3, 90) + " " + passage, prose(4, 80) + " " + passage + " " + prose(5, 30), None, "", "Few words", "few WORDS", "x" * 20_000, "ab " * 400, "!?"]
    rows = [(i, t, "id", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def texts_of(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


def test_tokens_equal_the_library_and_decode(documents, empty):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(str(path))
    coder = bpe.WordCoder(path.read_text())
    for text in ["", " \n", "It's <|endoftext|>ÉTÉ!! x", "漢字 Σας", "a" * 3000, "1234 ½"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids
        assert coder.decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)
    rows = bpe.with_tokens(documents, path, ids="words").collect()
    assert len(rows) == 13 and all(r.words == library.encode(r.text or "", add_special_tokens=False).ids for r in rows)
    assert bpe.with_tokens(empty, path).count() == 0


def test_language_of_held_out_texts(spark, documents, empty):
    words = {"en": "the of and house with tree", "de": "der und das haus mit baum", "fr": "le et la maison avec arbre"}
    rng = random.Random(1)
    rows = [(name, " ".join(rng.choices(text.split(), k=12))) for name, text in words.items() for _ in range(40)]
    model = language.fit_language_model(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    reader = model.reader()
    assert [reader.predict(t)[0] for t in ("The houses and trees", "Das Haus und Bäume", "les maisons et arbres", "12 !", None)] == ["en", "de", "fr", "und", "und"]
    assert language.with_language(documents, model).where("lang_score between 0 and 1").count() == 13
    nothing = language.fit_language_model(spark.createDataFrame([], "lang string, text string"))
    assert nothing.reader().predict("words") == ("und", 0.0)
    assert language.with_language(empty, model).count() == 0


def test_grades_rank_held_out_texts(spark, empty):
    # Made-up insults and noise stand for toxic and poor texts.
    texts = [(3 * i + g, prose(i, 60) + ("", " !!! ### !!!" * 9, " you dolt")[g], (2, 1, 0)[g]) for i in range(80) for g in range(3)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, grade int")
    graded = quality.with_grades(rows, quality.fit_grades(rows, rows.where("doc_id < 180"))).where("doc_id >= 180").collect()
    assert np.mean([round(r.expected_grade) == r.grade for r in graded]) > 0.9
    assert all(r.tail_probabilities[0] >= r.tail_probabilities[1] for r in graded)
    assert quality.with_grades(empty, quality.fit_grades(empty, rows.where("false"))).count() == 0


def test_near_duplicates_equal_all_pairs(documents, empty):
    sets = {}
    for id, text in texts_of(documents).items():
        words = text.lower().split()
        sets[id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {id: id for id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicates(documents).collect()
    assert len(rows) == 13
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id) for r in rows)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_nodes_branch_and_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    base, rows = prose(7, 200).split(), []
    for i in range(30):
        words = list(base)
        words[5 * i] = f"changed{i}"
        rows.append((i, " ".join(words), "", 0))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.component_id for r in found} == {0}


def test_repeated_bytes_equal_a_scan_of_all_windows(documents, empty):
    seen, expected = set(), {}
    for id, text in sorted(texts_of(documents).items()):
        data = text.encode()
        keep = bytearray(b"\1" * len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                keep[i : i + 100] = bytes(100)
            seen.add(data[i : i + 100])
        expected[id] = bytes(b for b, k in zip(data, keep) if k)
    rows = repeated_bytes.without_repeated_bytes(documents).collect()
    assert len(rows) == 13 and all(bytes(r.kept) == expected[r.doc_id] for r in rows)
    assert repeated_bytes.without_repeated_bytes(empty).count() == 0


def test_suffixes_are_sorted():
    data = np.random.default_rng(1).integers(97, 99, 600).astype(np.uint8)
    order, shared = repeated_bytes.sorted_suffixes(data, np.arange(500), 30)
    found = [data[i : i + 30].tobytes() for i in order]
    assert found == sorted(found)
    assert all(len(os.path.commonprefix(pair)) == n for pair, n in zip(zip(found, found[1:]), shared[1:]))


@pytest.mark.parametrize("letters", [1, 2])
def test_many_suffixes_are_sorted(letters):
    data = np.random.default_rng(1).integers(97, 97 + letters, 20_100).astype(np.uint8)
    order, shared = repeated_bytes.sorted_suffixes(data, np.arange(20_050), 30)
    found = [data[i : i + 30].tobytes() for i in order]
    assert found == sorted(found)
    assert [len(os.path.commonprefix(pair)) for pair in zip(found, found[1:])] == shared[1:].tolist()


def test_similar_passages_cover_exact_and_changed_ones(documents, empty):
    found = {(r.doc_id, r.source_id): (r.start_word, r.end_word) for r in similar_passages.similar_passages(documents).collect()}
    assert found[1, 0] == (0, 300) and found[2, 0] == (0, 300)
    # A similarity of 0.75 lets a passage of 66 shingles reach up to 11 words beyond either end.
    assert 69 <= found[4, 3][0] <= 80 and 150 <= found[4, 3][1] <= 161
    assert {id for id, _ in found} <= {1, 2, 4, 10}
    assert similar_passages.similar_passages(empty).count() == 0


def test_similar_parts_equal_a_comparison_of_all_parts():
    rng, found = np.random.default_rng(5), 0
    for _ in range(60):
        a = np.arange(rng.integers(46, 92), dtype=np.uint32)
        b = np.delete(a, rng.integers(0, len(a), rng.integers(0, 14)))
        b = np.insert(b, rng.integers(0, len(b), rng.integers(0, 14)), 1000 + rng.permutation(1000)[:1])[:91]
        b = np.where(b >= 1000, 1000 + np.arange(len(b)), b).astype(np.uint32)
        if len(b) < 46:
            continue
        part = similar_passages.similar_part(a, b, 0.75)
        assert part == similar_passages._any_parts(a, b, 0.75)
        found += part is not None
    assert 10 < found


def windows_of_one_part(shingles):
    count = len(shingles)
    return pa.RecordBatch.from_pydict({
        "part": pa.array([7] * count, pa.int64()), "id": pa.array(range(count), pa.int64()), "first": pa.array([10] * count, pa.int64()),
        "block": pa.array([0] * count, pa.int32()), "tokens": pa.array([w.astype(np.uint32).tobytes() for w in shingles], pa.binary()),
    })


def test_windows_compared_in_bulk_equal_a_comparison_pair_by_pair():
    rng, shingles = np.random.default_rng(8), []
    for i in range(60):
        window = np.arange(91) + 1000 * (i % 3)
        changed = rng.integers(0, 91, rng.integers(0, 16))
        window[changed] = rng.integers(5000, 5000 + 20 * (1 + i % 2), len(changed))
        begin = rng.integers(0, 30)
        shingles.append(window[begin : begin + rng.integers(46, 62)])
    found = {}
    for batch in similar_passages._compare(0.75)(iter([windows_of_one_part(shingles)])):
        found |= {r["id"]: (r["start"] - 10, r["end"] - 10, r["source"]) for r in batch.to_pylist()}
    expected = {}
    for i, own in enumerate(shingles):
        parts = [(*part, j) for j in range(i) if (part := similar_passages._any_parts(own, shingles[j], 0.75))]
        if parts:
            expected[i] = tuple(f(column) for f, column in zip((min, max, min), zip(*parts)))
    assert found == expected and 10 < len(found) < 60


def test_windows_of_edited_copies_are_not_compared_one_by_one(monkeypatch):
    single, compared = similar_passages.similar_part, []
    monkeypatch.setattr(similar_passages, "similar_part", lambda a, b, *rest: compared.append(1) or single(a, b, *rest))
    shingles = [np.where(np.arange(60) // 5 == i % 12, 1000 + 60 * i + np.arange(60), np.arange(60)) for i in range(200)]
    batches = list(similar_passages._compare(0.75)(iter([windows_of_one_part(shingles)])))
    assert {id for batch in batches for id in batch["id"].to_pylist()} == set(range(1, 200))
    assert not compared


def test_passage_with_words_inserted_is_similar(spark):
    words = prose(11, 54).split()
    texts = [" ".join(words), " ".join(words[:27] + prose(12, 6).split() + words[27:])]
    found = similar_passages.similar_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.start_word, r.end_word, r.source_id) for r in found] == [(1, 0, 60, 0)]


@pytest.mark.parametrize("block", [1_000, 5])
def test_edited_versions_are_linked_with_the_unedited_one(spark, monkeypatch, block):
    monkeypatch.setattr(similar_passages, "BLOCK", block)
    words = prose(13, 50).split()
    versions = [words[:i] + ["changed"] + words[i + 1 :] for i in range(5, 45, 2)]
    texts = [" ".join(v) for v in [*versions[:10], words, *versions[10:]]]
    found = similar_passages.similar_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    sets = [{tuple(t.split()[i : i + 5]) for i in range(46)} for t in texts]
    expected = {i for i in range(len(sets)) if any(len(sets[i] & s) >= 0.75 * len(sets[i] | s) for s in sets[:i])}
    assert {r.doc_id for r in found} == expected


def test_contamination_equals_a_scan_of_all_windows(spark, documents, empty):
    items = [(1, prose(2, 70)), (2, "few words"), (3, ""), (4, None), (5, prose(1, 300)[:200]), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    pattern = re.compile(contamination.NOT_A_WORD.replace("[", "[^", 1))
    windows = {}
    for id, text in items[:-1]:
        words = pattern.findall((text or "").lower())
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(id))
    texts = texts_of(documents)
    for row in contamination.contaminated_documents(documents, benchmark).collect():
        words, hit, found = pattern.findall(texts[row.doc_id].lower()), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit, found = hit | set(range(i, i + len(window))), found | ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
    assert contamination.contaminated_documents(documents, benchmark.where("false")).where("n_hit = 0").count() == 13
    assert contamination.contaminated_documents(empty, benchmark).count() == 0


def test_personal_data_and_what_repeats_it(spark, documents):
    # Made-up addresses and numbers.
    text = "Ask a.b@example.com or +1 (988) 555-2485, 10.0.0.255, 4387513035237269. Not 10.0.0.256; but 988 555-2485 again."
    rows = spark.createDataFrame([(1, text), (2, "Order 555-2485 998"), (3, None)], "doc_id bigint, text string")
    model = personal_data.fit_field(rows)
    found = {r.doc_id: r for r in personal_data.with_personal_data(rows, model).collect()}
    assert found[1].redacted_text == "Ask [EMAIL] or [PHONE], [IP], [CARD]. Not 10.0.0.256; but [PHONE] again."
    assert [s.pattern for s in found[1].personal_data] == [True] * 4 + [False]
    assert not found[2].personal_data and found[3].redacted_text is None
    assert personal_data.with_personal_data(documents, model).where("size(personal_data) = 0").count() == 13


def test_numbers_long_before_their_first_match_are_found(spark):
    # Made-up numbers.
    text = "Call 988 555-2485 now. " * 20 + "From abroad: +1 (988) 555-2485."
    rows = spark.createDataFrame([(1, text), (2, "Order 555-2485 998")], "doc_id bigint, text string")
    base, added = personal_data.find(text, personal_data.fit_field(rows))
    assert [s.kind for s in base] == ["phone"] and [s.kind for s in added] == ["phone"] * 20


def test_urls_follow_given_rules_then_mined_ones(spark):
    rules = [url_rules.Rule("com", "/", "allow"), url_rules.Rule("com", "/ads/", "block")]
    urls = [f"http://a{i % 3}.com/{part}/{i}" for i in range(60) for part in ("ads", "news")]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://b.net/ads/1", "HTTP://B.NET?x", "plain", None, "x://EVILcom/ads/"]], "url string")
    found = {r.url: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert found["http://a1.com/ads/1"].verdict == "block" and found["http://a1.com/ads/1"].rule == "com/ads/"
    assert found["http://a1.com/news/1"].rule == "com/"
    assert (found["http://b.net/ads/1"].rule, found["http://b.net/ads/1"].verdict) == (None, "block")
    assert (found["HTTP://B.NET?x"].host, found["HTTP://B.NET?x"].path, found["HTTP://B.NET?x"].verdict) == ("b.net", "", "allow")
    assert found["plain"].host == found[None].host == "" and found["x://EVILcom/ads/"].rule is None
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0


def test_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 24))
    values[50:60] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values / np.linalg.norm(values, axis=1, keepdims=True))]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0]), rows[7]]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()
    unit, hits = np.array([v for _, v in rows]), 0
    for query in range(0, 400, 20):
        away = np.sqrt(((unit - unit[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(s == pytest.approx(away[i]) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(np.lexsort((np.arange(400), away))[:10].tolist()))
    assert hits >= 0.9 * 200
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == list(range(50, 60))


def test_repeated_vectors_do_not_crowd_out_neighbours(spark):
    rows = [(i, [1.0, i / 1000]) for i in range(20)]
    vectors = spark.createDataFrame(rows + [rows[1]] * 30, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))


@pytest.mark.parametrize("size", [1, 6, 12])
def test_small_tables_give_all_neighbours(spark, size):
    rows = np.random.default_rng(size).normal(size=(size, 8)).tolist()
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors).orderBy("query_id", "rank").collect()
    expected = []
    for i, query in enumerate(rows):
        away = sorted((float(np.sqrt(((np.array(v) - np.array(query)) ** 2).sum())), j) for j, v in enumerate(rows) if j != i)
        expected += [(i, rank, j) for rank, (_, j) in enumerate(away[:10], 1)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == expected


def test_whole_words_decide_the_language():
    model = language.LanguageModel({"a": {"lorema": 5, "ipsuma": 5}, "b": {"dolorb": 5, "sitb": 5}})
    assert model.reader().predict("lorema" * 20 + "dolorb" * 7)[0] == "a"
    assert model.reader().predict("dolorb" * 20 + "lorema" * 7)[0] == "b"
    assert model.reader().predict("½ ² ① Ⅷ 12_3") == ("und", 0.0)
    assert language.word_counts("½Ab² ab Ⅷ") == {"ab": 2}


def test_repeated_addresses_are_found_whatever_their_length():
    # Addresses made up for the test.
    long = "x" * 80
    text = f"{long}@mail.example or {long}@mail and @ a@ @b"
    places = [(n.start, n.end, n.label) for n in personal_data.candidates(text, personal_data.patterns(text))]
    assert places == [(0, 93, 1), (97, 182, 0)]
