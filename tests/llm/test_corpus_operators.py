"""Corpus operators against brute force, public tokenizer libraries and odd rows.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import (bpe, exact_duplicates, mixing, near_duplicates, personal_data, quality,
                          repeated_passages, term_fingerprints, token_counts, toxicity)
from shoplens.llm.fuzzy_lexicon import FuzzyLexicon
from shoplens.llm.queries import tokenizer_path

WORDS = "the river boat moved slowly past old mills while birds sang over green hills".split()
SCHEMA = "doc_id bigint, text string, source string, score string, n_tokens string, ids string"


def prose(seed: int, size: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randint(0, 60)) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 200)
    near = base.replace("boat", "ship", 1)
    out = {1: base, 2: base, 3: near, 4: None, 5: "", 6: "   \n\n ", 7: "one two", 8: "one two",
           9: "it's  we'll 'tis\n\n x y 12,5 été <|endoftext|> ''s",
           10: prose(2, 30_000), 11: "a" * 5000, 12: base[:400] + " " + prose(3, 50),
           13: "write to ann.lee@mail.example.com or +1 (212) 555-0134, host 10.0.0.255",
           14: "4111 1111 1111 1111 and 300.1.1.1"}
    return out | {i: prose(i, 60) for i in range(20, 40)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a repeated row, NULL sources and columns named like results."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, texts, empty):
    from tokenizers import Tokenizer
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).collect():
        text = texts[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False)), row.doc_id
    assert token_counts.count_tokens(empty, path).count() == 0


def test_encoding_equals_the_library_and_round_trips(docs, texts, empty):
    import tiktoken
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.read_ranks(path),
                                special_tokens={})
    encoded = bpe.encode(docs, path, offsets=True, decoded=True)
    rows = bpe.decode(encoded, path, out_col="again").collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert row.ids == library.encode_ordinary(data.decode())
        assert bytes(row.decoded) == bytes(row.again) == data
        ends = [*row.offsets[1:], len(data)]
        assert [data[a:b] for a, b in zip(row.offsets, ends)] == \
            [library.decode_single_token_bytes(i) for i in row.ids]
    assert bpe.decode(bpe.encode(empty, path), path).count() == 0
    # Any run of tokens decodes on its own, wherever it starts.
    vocabulary, row = bpe.Vocabulary(bpe.read_ranks(path)), max(rows, key=lambda r: len(r.ids))
    part = slice(100, 250)
    run = vocabulary.decode(np.array(row.ids[part]), np.array(row.offsets[part]), np.array([150]))
    assert run[0].as_py() == bytes(row.decoded)[row.offsets[100]:row.offsets[250]]


def test_exact_duplicates(docs, texts, empty):
    groups = Counter((t or "") for t in [*texts.values(), texts[39]])
    for row in exact_duplicates.exact_duplicates(docs).collect():
        text = texts[row.doc_id] or ""
        keep = max(i for i, t in texts.items() if (t or "") == text)
        assert (row.keep_id, row.group_size, row.kept) == (keep, groups[text], keep == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, texts, empty):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    for row in repeated_passages.remove_repeated_passages(docs, docs_per_group=5).collect():
        own = words[row.doc_id]
        gone = set()
        for k in range(len(own) - 12):
            if first[tuple(own[k:k + 13])] < row.doc_id:
                gone.update(range(k, k + 13))
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert {k for r in row.removed for k in range(r.first, r.last + 1)} == gone
    one_group, many = (repeated_passages.remove_repeated_passages(docs, docs_per_group=n)
                       for n in (1000, 5))
    assert sorted(one_group.collect()) == sorted(many.collect())
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_near_duplicates_link_copies_and_near_copies_only(docs, empty):
    rows = {r.doc_id: r for r in near_duplicates.similar_documents(docs).collect()}
    assert {i for i, r in rows.items() if r.group_id == 1} == {1, 2, 3}
    assert (rows[2].class_id, rows[2].n_links, rows[3].n_links) == (1, 1, 1)
    assert rows[8].class_id == 7 and rows[8].n_links == 0
    assert all(rows[i].group_id == i and rows[i].n_links == 0 for i in (4, 5, 6, 12, 20))
    assert near_duplicates.similar_documents(empty).count() == 0


def test_near_duplicates_in_a_cluster_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 8)
    base = prose(5, 150).split()
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1:]]) for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in texts]
    rows = near_duplicates.similar_documents(docs).collect()
    for r in rows:
        near = [len(s & sets[r.doc_id]) / len(s | sets[r.doc_id]) >= 0.8 for s in sets]
        assert (r.group_id, r.n_links) == (0, sum(near) - 1)


def test_mixing_keeps_every_prefix_within_a_block(spark, docs, texts, empty):
    rows = [(i, "abc"[min(2, i * 7 % 10 // 4)]) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string"),
                               {"a": 2, "b": 1, "c": 1}, block_docs=10)
    order = [r.source for r in mixed.orderBy("position").collect()]
    seen, left = Counter(), Counter(order)
    for n, source in enumerate(order, 1):
        seen[source] += 1
        assert all(abs(seen[s] - n * w) < 11 for s, w in (("a", .5), ("b", .25), ("c", .25)))
        if left[source] - seen[source] < 10:
            break
    assert n > 1000 and len(order) == 4000
    odd = mixing.mix_sources(docs)
    assert odd.count() == len(texts) + 1 == odd.select("position").distinct().count()
    assert mixing.mix_sources(empty).count() == 0


def test_mixing_never_drifts_from_uneven_weights():
    sizes = [300_000, *(9_000 + 100 * i for i in range(60))]
    weights = np.array(sizes) ** 0.7
    streams = [mixing.Stream.of(*np.array([[n], [w], [1]])) for n, w in zip(sizes, weights)]
    source = np.repeat(np.arange(len(sizes)), sizes)
    place = mixing.places(streams, source, np.concatenate([np.arange(n) for n in sizes]))
    order = np.full(len(source), -1)
    order[place] = source
    assert (order >= 0).all()  # every place is taken once
    lasts = min(np.flatnonzero(order == i)[-1] for i in range(len(sizes)))
    assert lasts > 200_000
    for i, share in enumerate(weights / weights.sum()):
        seen = np.cumsum(order[:lasts] == i)
        assert np.abs(seen - share * np.arange(1, lasts + 1)).max() < mixing.BLOCK_DOCS


def test_mixing_takes_any_number_of_sources(spark):
    sizes = {f"site{i}": 3000 if i == 0 else 5 + i % 30 for i in range(300)}
    names = [name for name, size in sizes.items() for _ in range(size)]
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id bigint, source string")
    for weights, block in ((None, 100), (sizes, 100), (sizes, 10)):
        rows = mixing.mix_sources(docs, weights, block_docs=block).orderBy("position").collect()
        assert [r.position for r in rows] == list(range(len(names)))
        assert sorted(r.doc_id for r in rows) == list(range(len(names)))
        order = np.array([r.source for r in rows])
        for name, size in sizes.items() if weights else ():
            targets = size / len(names) * np.arange(1, len(names) + 1)
            assert np.abs(np.cumsum(order == name) - targets).max() < block, name


def test_fingerprints_tell_edited_texts_from_others(docs, empty):
    lexicon = term_fingerprints.term_lexicon(docs)
    prints = {r.doc_id: r.f for r in term_fingerprints.add_fingerprints(
        docs, lexicon, {"text": "f"}).collect()}
    assert prints[1] == prints[2] and prints[4] == prints[5] == prints[6]
    assert term_fingerprints.likeness_of(prints[1], prints[3]) > 0.7
    assert term_fingerprints.likeness_of(prints[1], prints[10]) < 0.2
    assert not term_fingerprints.term_lexicon(empty).any()


def test_fingerprints_of_edited_copies_of_a_very_common_text(spark):
    def text(n: int, size: int = 120) -> str:
        return " ".join(f"word{n}x{i}" for i in range(size))

    rows = [(i, text(0 if i < 15 else i)) for i in range(45)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    lexicon = term_fingerprints.term_lexicon(docs)
    common, edited, other = term_fingerprints.fingerprint_texts(
        [text(0), text(0) + " " + text(20, 30), text(20)], lexicon)
    assert term_fingerprints.likeness_of(common, edited) > 0.6
    assert term_fingerprints.likeness_of(common, other) < 0.2


def test_likeness_falls_as_a_text_outgrows_the_other():
    everything = np.ones(1 << term_fingerprints.SLOT_BITS, bool)
    sizes = [64, 80, 96, 128, 192, 256, 512, 129]
    means = np.zeros(len(sizes))
    for seed in range(60):
        terms = [f"t{seed}x{i}" for i in range(512)]
        first, *others = term_fingerprints.fingerprint_texts(
            [" ".join(terms[:size]) for size in [64, *sizes]], everything)
        means += [term_fingerprints.likeness_of(first, o) / 60 for o in others]
    assert means[0] > 0.999 and (np.diff(means[:-1]) < -0.05).all() and means[-2] > 0.05
    assert abs(means[-1] - means[3]) < 0.1  # 128 and 129 terms start at different levels


def strict_by_patterns(text: str) -> list[tuple[int, int, int]]:
    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
              lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([ -]?[0-9])+",
              lambda s: 12 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
             (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (rule, ok) in enumerate(rules)
                  for m in re.finditer(rule, text) if ok(m[0]))


def test_strict_spans_equal_plain_patterns():
    chosen = random.Random(4)
    for _ in range(5000):
        text = "".join(chosen.choice(chosen.choice(["a@.-b%", "0123456789", "1.2.3", "+ ()-"]))
                       for _ in range(chosen.randint(0, 40)))
        assert personal_data.strict_spans(text) == strict_by_patterns(text), text


def test_personal_data_spans(docs, texts, empty):
    model = personal_data.fit_personal_data(docs)
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert [(s.kind, texts[13][s.start:s.end]) for s in rows[13].strict] == [
        ("email", "ann.lee@mail.example.com"), ("phone", "+1 (212) 555-0134"), ("ip", "10.0.0.255")]
    assert [s.kind for s in rows[14].strict] == ["card"] and not rows[4].strict
    assert personal_data.find_personal_data(empty, model).count() == 0


def test_loose_spellings_are_added(spark):
    chosen = random.Random(6)

    def number(size: int) -> str:
        return "".join(chosen.choice("123456789") for _ in range(size))

    def card() -> str:
        start = "4" + number(14)
        digits = next(start + d for d in "0123456789" if personal_data.luhn(start + d))
        return " ".join(digits[i:i + 4] for i in (0, 4, 8, 12))

    strict = [f"write to ann{i}@mail{i}.com or call +1 212 {number(3)} {number(4)}, pay with card "
              f"{card()} from host 10.0.{i}.7 on 2024-01-05 10:30, order {number(10)}, "
              f"part 4321.{number(4)}.77.12" for i in range(100)]
    loose = {"email": "ann (at) mail (dot) com", "phone": "212 555 0134",
             "card": "4111.1111.1111.1111", "ip": "10 (dot) 0 (dot) 0 (dot) 1"}
    texts = [*(f"please write, call, pay by card or use host {t} today" for t in loose.values()),
             "the card 4111.1111.1111.1112 and host 10 (dot) 0 (dot) 0 (dot) 999 are wrong"]
    # Most of the corpus uses loose spellings, which must not teach the model to reject them.
    docs = spark.createDataFrame(list(enumerate([*texts, *strict, *texts[:4] * 100])),
                                 "doc_id bigint, text string")
    model = personal_data.fit_personal_data(docs)
    rows = personal_data.find_personal_data(docs.filter("doc_id < 5"), model).orderBy("doc_id")
    found = [[(s.kind, text[s.start:s.end]) for s in r.added]
             for r, text in zip(rows.collect(), texts)]
    assert found == [*([item] for item in loose.items()), []]


def test_lookalikes_are_no_personal_data(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = personal_data.fit_personal_data(docs)
    harmless = ["978-3-16-148410-0", "51.5007 12.1246", "12-10 21-15 30-28", "1 250 000 000"]
    cards = "4111 1111 1111 1111 5500 0000 0000 0004"
    personal = {f"pay by card {cards} today": cards.replace(" 5500", "|5500").split("|"),
                "please call 212 555 0134 today": ["212 555 0134"],
                "my phone: 0044 20 7946 0958": ["0044 20 7946 0958"],
                "write to ann (at) mail (dot) com": ["ann (at) mail (dot) com"]}
    texts = [*personal, *(f"{before}{t}{after}" for t in harmless for before, after in (
        ("", ""), ("It says ", " on the page."), ("The number is ", ".")))]
    rows = personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect()
    found = {texts[r.doc_id]: [texts[r.doc_id][s.start:s.end] for s in r.added] for r in rows}
    assert found == {t: personal.get(t, []) for t in texts}


def test_fuzzy_lexicon_equals_edit_distance():
    terms = {"idiot": 1.0, "worthless": 1.0, "scum": 1.0, "blor*": 1.0}
    lexicon = FuzzyLexicon(terms)

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    chosen = random.Random(3)
    for _ in range(4000):
        word = list(chosen.choice(["idiot", "worthless", "scum"]))
        for _ in range(chosen.randint(0, 3)):
            at = chosen.randrange(len(word) + 1)
            word[at:at + chosen.randint(0, 1)] = chosen.choice(["", "x", "o", "t"])
        word = "".join(word)
        near = [(distance(word, t), t) for t, k in (("idiot", 1), ("worthless", 2), ("scum", 0))
                if distance(word, t) <= k]
        assert lexicon.match(word) == (min(near)[::-1] if near else None), word
    assert lexicon.match("blorquist") == ("blor*", 0) and lexicon.match("blo") is None


def test_masked_and_joined_words_are_found():
    evidence = toxicity.Evidence({"idiot": 5.0, "worthless": 5.0})
    for word in ("1diot", "xidiot", "diot", "id!ot", "w*rthless", "(Idi0t!)", "you,idiot", "“idiot”"):
        assert evidence.of(f"you are {word} today")[0] > 0, word
    assert evidence.of("it's a well-known, kind letter")[0] == 0


EVERYDAY = (
    "The laser show starts at nine.",
    "The new office is closer to the station and has lower rent.",
    "It is worth a walk along the path.",
    "We lose an hour tonight, and the moon rises over the crown of the hill. A looser belt is fine, "
    "the worst of the crash is over, and the last of the draw may cast again. The studio is closed.",
    "Der sachliche Bericht über fachliche Fragen ist länger als der letzte. Die nächtlichen Züge fahren "
    "später, und wer den Weg nicht kennt, fragt am besten im Laden nach der Karte.",
    "Le laser de la salle est cassé, mais le patron pense que la pluie va cesser. On se retrouve "
    "demain près du pont, avec du pain, du fromage et un peu de temps.",
    "Tras la lluvia, el camino hacia la losa del puente es largo. El trasto viejo queda en el patio, "
    "y la bombera compra pan, queso y un poco de café para todos.")


def test_everyday_texts_are_not_toxic_but_masked_insults_are(spark, data_root):
    from shoplens.llm.queries import fitted_toxicity
    model = fitted_toxicity(spark, f"{data_root}/sf0.1")
    evidence = toxicity.Evidence(model.terms)

    def score(text: str) -> float:
        return float(model.score(np.array([evidence.of(text)]))[0])

    for text in EVERYDAY:
        assert score(text) < 0.7, text
    assert score(" ".join(EVERYDAY[:3])) < 0.7
    for word in ("idiot", "idiots", "1diot", "id!ot", "w*rthless", "worthles", "loooser", "idi0tic"):
        assert score(f"you are {word} and nobody likes you") >= 0.7, word


def test_quoted_terms_weigh_less():
    evidence = toxicity.Evidence({"idiot": 5.0})
    plain, quoted = evidence.of("you are an idi0t"), evidence.of('she read "you idiot" aloud')
    assert plain[0] > quoted[0] > 0 == evidence.of("a kind letter")[0]


@pytest.mark.parametrize("column, fit, score", [
    ("quality", quality.fit_quality, quality.score_quality),
    ("toxic", toxicity.fit_toxicity, toxicity.score_toxicity)])
def test_classifiers_on_held_out_labels(spark, data_root, docs, empty, column, fit, score):
    from pyspark.sql import functions as F
    all_docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").filter(f"{column} IS NOT NULL")
    held = F.pmod("doc_id", F.lit(3)) == 1
    model = fit(all_docs, labels.filter(~held), sample_rows=5000)
    tested = score(all_docs.join(labels.filter(held), "doc_id", "left_semi"), model)
    rows = tested.join(labels, "doc_id").select("score", column).collect()
    right = np.mean([(s >= 0.5) == (y == 1) for s, y in rows])
    assert right > 0.97
    odd = score(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert score(empty, model).count() == 0
    nothing = fit(all_docs, labels.limit(0))
    assert 0 <= score(docs, nothing).first().score <= 0.5


def test_pipeline_keeps_clean_documents(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns
        assert 0.75 * docs.count() <= kept.count() <= docs.count()
        docs = kept
    assert os.environ["TOKENIZER_DIR"] and pipeline.run(spark, folder).count() == docs.count()


def test_pipeline_result_keeps_the_mixed_order(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, prose(i, 5 * (1 + i // 10) ** 3)) for i in range(40)]  # later files are larger
    spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(
        4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mixed")
    docs = spark.read.parquet(f"{tmp_path}/mixed")
    assert len(docs.inputFiles()) == 4
    result = pipeline.encoded(spark, docs, "")
    assert [r.doc_id for r in result.collect()] == list(range(40))
    result.write.parquet(f"{tmp_path}/encoded")
    again = spark.read.parquet(f"{tmp_path}/encoded").orderBy("position")
    assert [r.doc_id for r in again.collect()] == list(range(40))
