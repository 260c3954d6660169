"""The training-data operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from claimlake.llm import mixing, neighbours, packing, pages, quality, roles, syncmers, tokens, toxicity
from claimlake.llm.cuckoo import CuckooFilter
from claimlake.llm.labelled import training_texts
from claimlake.llm.lines import LineIndex
from claimlake.llm.near_copies import near_copy_groups, without_near_copies

DOCS = "doc_id long, text string, source string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n)]


def test_near_copies_match_brute_force(spark):
    rng, rows = random.Random(4), [(1, None, "s"), (2, "", "s"), (3, "two words", "s"), (4, "Two  WORDS", "s"), (None, "no id at all here now", "s")]
    for group in range(6):
        base = prose(group, 80)
        for copy in range(8):
            words = list(base)
            for _ in range(copy // 2):
                words[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
            rows.append((10 + group * 10 + copy, " ".join(words), "s"))
    rows.append(rows[-1])  # a repeated row
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(spark.createDataFrame(rows, DOCS)).collect()}

    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t, _ in rows}
    label = {i: i for i in sets if i is not None}
    for _ in label:
        for a in label:
            for b in label:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {i: c for i, (_, c) in found.items() if i is not None} == label
    assert {i: n for i, (n, _) in found.items()} == {i: len(s) for i, s in sets.items()}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(2, "a b c d e f", "x"), (1, "a b c d e f", "y"), (3, "", "x"), (None, None, None)], DOCS)
    assert {r.doc_id for r in without_near_copies(docs).collect()} == {1, 3, None}


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    a, b, c, d, e = (" ".join(prose(20 + i, 60)) for i in range(5))
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c + " more"), (5, d), (5, d), (6, e), (6, e + " more"), (None, a), (7, ""), (7, "")]
    found = without_near_copies(spark.createDataFrame([(i, t, "s") for i, t in rows], DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text[: len(a) // 2]) for r in found) == sorted((i, t[: len(a) // 2]) for i, t in [(1, a), (2, b), (0, c), (5, d), (6, e), (7, ""), (7, "")])


def test_lines_are_counted_and_forgotten(spark):
    line = "A line that is long enough to count as a key"
    docs = spark.createDataFrame([(i, f"own {i}\n {line} \nshort", "s") for i in range(5)] + [(9, None, "s")], DOCS)
    index = LineIndex(spark, shards=4).insert(docs.filter("doc_id < 3")).insert(docs.filter("doc_id >= 3"))
    kept = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in index.without_repeated(docs).collect()}
    assert kept[4] == (f"own 4\n {line} \nshort", 3, 0)
    assert kept[0] == ("own 0\nshort", 3, 1)
    assert kept[9] == ("", 1, 0)
    index.delete(docs.filter("doc_id = 4").select("doc_id"))
    assert [tuple(r)[2:] for r in index.counts.collect()] == [(4, 3)]
    assert all(r.n_dropped == 0 for r in index.without_repeated(docs).collect())


def test_cuckoo_filter_finds_all_until_removed():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    held = CuckooFilter()
    held.add(keys[:100])
    held.add(keys[100:])
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(keys).all()
    held.remove(keys[:2500])
    assert held.contains(keys[2500:]).all()
    assert held.contains(keys[:2500]).mean() < 0.01


def test_cuckoo_filter_of_several_layers_loses_no_other_key():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 40000, dtype=np.uint64)
    parts = [CuckooFilter(), CuckooFilter()]
    parts[0].add(keys[:6000])
    parts[1].add(keys[6000:])
    held, present = CuckooFilter(parts[0].layers + parts[1].layers), np.ones(len(keys), bool)
    for removed, added in [(slice(25000, 40000), slice(25000, 30000)), (slice(10000, 30000), slice(10000, 15000))]:
        held.remove(keys[removed])
        present[removed] = False
        assert held.contains(keys[present]).all()
        held.add(keys[added])
        present[added] = True
        assert held.contains(keys[present]).all()
    assert held.contains(keys[~present]).mean() < 0.01


def test_packing_keeps_every_piece_without_gaps(spark):
    lengths = np.random.default_rng(2).integers(1, 4097, 500).tolist() + [4096, 1, 1]
    packed = packing.pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")).toPandas()
    assert sorted(packed.length) == sorted(lengths)
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all()
        assert s.length.sum() <= 4096
    assert sum(lengths) / (packed.sequence_id.nunique() * 4096) > 0.9
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0


def test_workers_keep_no_words_after_tokenising(spark):
    vocabulary = {w: i for i, w in enumerate(["[UNK]", *(f"w{i}" for i in range(50))])}
    tokenizer = Tokenizer(WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    docs = spark.range(0, 64, 1, 8).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("w1"), F.concat(F.lit("w"), F.col("id") % 50)).alias("text"))
    pieces = packing.tokenised_pieces(docs, tokenizer.to_str(), 99).toPandas()
    assert len(pieces) == 64 and set(pieces["length"]) == {3}

    def held(batches):
        for _ in batches:
            kept = list(tokens._encoders.values())
            yield pa.RecordBatch.from_pydict({"encoders": [len(kept)], "words": [sum(len(e.known) for e in kept)]})

    workers = spark.range(0, 64, 1, 64).mapInArrow(held, "encoders long, words long").toPandas()
    assert workers["encoders"].max() == 1
    assert workers["words"].max() == 0


def test_mix_keeps_all_and_repeats_within_the_limit(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "large" if i % 10 else "small") for i in range(400)] + [(None, None, None)], DOCS)
    plan = mixing.plan_mix(docs, mixing.Mix(max_repeats=2.0, block_tokens=500)).toPandas()
    assert plan[plan.epoch == 0].shape[0] == 401
    assert plan.epoch.max() == 1
    assert mixing.mixed(docs, mixing.Mix()).columns == docs.columns


def test_a_full_first_pass_takes_the_last_document_of_a_huge_source(spark):
    last = 1 - 1e-11
    rows = spark.createDataFrame([(0, 1.0, last), (0, 1 - 1e-15, 1.0), (1, 2.0, last), (0, 0.5, 1.2)], "epoch int, passes double, position double")
    assert [r[0] for r in rows.select(mixing.is_taken(F.col("epoch"), F.col("passes"), F.col("position"))).collect()] == [True, True, False, False]


def test_role_repair_is_cheapest_and_cut_independent():
    rng = random.Random(3)
    for _ in range(100):
        chat = [rng.randrange(4) for _ in range(rng.randint(2, 9))]
        cut = rng.randint(1, len(chat) - 1)
        parts = [chat[:cut], chat[cut:]]
        sums = [roles.summary(p) for p in parts]
        table = pa.table({
            "conv_id": [1, 1], "slice": [0, 1], "turns": [len(p) for p in parts],
            "costs": [s[0].ravel().tolist() for s in sums], "orders": [s[1].ravel().tolist() for s in sums],
        })
        known = roles._chained(table).to_pylist()
        assert sum((roles.repair(p, k["entry"], tuple(k["after"])) for p, k in zip(parts, known, strict=True)), []) == roles.repair(chat)


def test_rendered_chat(spark):
    # invented turns
    rows = [(1, 0, "human", "Hi"), (1, 1, "user", "there"), (1, 2, None, "Hello"), (1, 2, None, "Hello")]
    turns = roles.repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    text = "".join(r.rendered for r in turns.orderBy("position").collect())
    assert text == "<|user|>\nHi\n\nthere<|end|>\n<|assistant|>\nHello<|end|>\n"


def test_neighbours_are_exact_when_all_is_searched(spark):
    x = np.random.default_rng(5).normal(size=(60, 4)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [0.0] * 4), (102, [float("nan")] * 4), (103, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors.filter("vec_id = 0"), vectors, neighbours.fit(vectors), k=5).orderBy("rank").collect()
    ids, held = np.array([*range(60), 103]), np.vstack([x, x[:1]])
    d = np.sqrt(((held - x[0]) ** 2).sum(axis=1))
    d[0] = np.inf
    assert [r.vec_id for r in found] == ids[np.lexsort((ids, d))[:5]].tolist()


def test_wide_ties_go_to_the_smallest_ids(spark):
    axes = np.vstack([np.eye(32), -np.eye(32)])
    rows = [(0, [0.0] * 31 + [1e-9])] + [(i + 1, v.tolist()) for i, v in enumerate(np.roll(axes, 7, axis=0)[:, :31])]
    rows = [(i, [*v, 0.0][:32]) for i, v in rows if i == 0 or any(v)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors.filter("vec_id = 0"), vectors, neighbours.fit(vectors)).orderBy("rank").collect()
    assert [r.vec_id for r in found] == sorted(i for i, _ in rows)[1:11]


def test_neighbours_in_many_partitions_are_found(spark):
    random = np.random.default_rng(9)
    x = random.normal(size=(60, 8))[random.integers(0, 60, 4000)] * 3 + random.normal(size=(4000, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    router = neighbours.fit(vectors)
    assert router.out.shape[1] == 16
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(vectors.filter("vec_id % 40 = 0"), vectors, router).collect()}
    d = np.sqrt(((x[::40, None] - x) ** 2).sum(axis=2))
    d[np.arange(100), np.arange(0, 4000, 40)] = np.inf
    right = {(q * 40, v) for q, near in enumerate(np.argsort(d, axis=1)[:, :10].tolist()) for v in near}
    assert len(found) == 1000
    assert len(found & right) >= 900


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_learn_a_marker_word(spark, module):
    rng = random.Random(6)
    good = module is quality
    texts = [(" ".join(prose(i, 40) + ["marker"] * (i % 2) + prose(i + 999, 20)), i % 2) for i in range(400)]
    rng.shuffle(texts)
    table = pa.table({"text": [t for t, _ in texts], "label": [y for _, y in texts], "lang": ["en"] * 400})
    model = module.train(table.slice(0, 300))
    scores = module.score_texts(model, table["text"].combine_chunks().slice(300) if not isinstance(table["text"].combine_chunks(), pa.ChunkedArray) else table["text"].combine_chunks().chunk(0).slice(300))
    right = (scores >= 0.5) == np.array([y for _, y in texts[300:]], bool)
    assert right.mean() > (0.8 if good else 0.9)
    assert len(module.score_texts(model, pa.array([None, "", "x" * 10**5]))) == 3


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up words; the rare one is only in a text longer than most, among more labelled texts than one task learns from.
    docs = [(i, " ".join(prose(i, 8) + ["marker"] * (i % 2)), "s") for i in range(6000)]
    docs += [(i, "a1 b2 " * 9_000 + "rareword", "s") for i in range(6000, 6060)]
    labels = spark.createDataFrame([(i, int(i >= 6000 or i % 2)) for i, _, _ in docs], "doc_id long, toxic int")
    documents = spark.createDataFrame(docs, DOCS)
    texts = training_texts(documents, labels, "toxic", share_rows=1000)
    learned = sum(zlib.crc32(str(i).encode()) % 3 != 1 for i, _, _ in docs)
    assert texts.count() == learned > 4000
    assert texts.rdd.getNumPartitions() == -(-learned // 1000)
    model = toxicity.fit(documents, labels)
    clean, marked, rare = toxicity.score_texts(model, pa.array(["a1 b2 c3", "a1 marker c3", "a1 rareword c3"]))
    assert clean < 0.5 < min(marked, rare)
    assert model.thresholds[""] <= 0.95  # no language is known: all texts set one threshold


def test_fingerprints(spark):
    words = prose(7, 300)
    rows = [(3, " ".join(words), "s"), (2, " ".join(words[:150] + prose(8, 150)), "s"), (1, "a", "s"), (0, None, "s")]
    r = {x.doc_id: x for x in syncmers.spliced_with_next(spark.createDataFrame(rows, DOCS)).withColumn("near", syncmers.likeness(F.col("fingerprint"), F.col("next_fingerprint"))).collect()}
    assert 0.2 < r[3].near < 0.5
    assert r[0].edited_text == ""
    assert r[1].edited_text == "a"
    half = len(rows[0][1]) // 2
    assert r[3].edited_text == rows[0][1][: len(rows[0][1]) - half] + rows[1][1][:half]


def test_likeness_sees_small_edits_and_passages_in_long_texts(spark):
    long = prose(11, 6000)
    passage = prose(12, 50)
    edited = long[:3000] + ["changed"] + long[3001:]
    pairs = {
        "same": (long, long),
        "edited": (long, edited),
        "passage": (long[:3000] + passage + long[3000:], prose(13, 1000) + passage + prose(14, 5000)),
        "unlike": (long, prose(13, 6000)),
        "swapped": (long, long[4000:] + long[:4000]),
        "repeated": (long[:100] * 3, long[:100]),
    }
    rows = spark.createDataFrame([(k, " ".join(a), " ".join(b)) for k, (a, b) in pairs.items()], "k string, a string, b string")
    near = {r.k: r.near for r in rows.select("k", syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b"))).alias("near")).collect()}
    assert near["same"] == 1
    assert 0.99 < near["edited"] < 1
    assert near["passage"] > near["unlike"] == 0
    assert 0.45 < near["swapped"] < 0.55
    assert 0.3 < near["repeated"] < 0.36


def test_likeness_is_the_longest_common_order(spark):
    rng, rows = random.Random(15), []
    for n in [1, 2, 5, 9, 30] * 4:
        a = [f"{x:08X}" for x in rng.sample(range(10**6), n)]
        b = rng.sample(a, n)
        best = [1] * n
        for i in range(n):
            best[i] += max((best[j] for j in range(i) if a.index(b[j]) < a.index(b[i])), default=0)
        rows.append(("-".join(a), "".join(b), max(best) / (2 * n - max(best))))
    found = spark.createDataFrame(rows, "a string, b string, right double").select("right", syncmers.likeness(F.col("a"), F.col("b")).alias("near"))
    assert all(r.near == pytest.approx(r.right) for r in found.collect())


def test_main_text_leaves_surroundings_out():
    page = (
        "<body><nav><a>Menu</a></nav><article><h1>T &amp; U</h1><p>One, <b>two</b>.<br>Three."
        "<p class='ad'>Buy!</p><div id=comments><p>Nice, really.</p></div></article><footer>F</footer>"
    )
    assert pages.main_text(page) == "T & U One, two. Three."
    assert pages.main_text(None) == ""


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><p>One, two.</p><p>Three.</p></body>",
        "<head><style>p {}</style><p>One, two.</p><p>Three.</p>",
        "<body><p>One, <svg class='icon'/>two.</p><p>Three.</p><svg><text>no</text></svg>",
        "<body><p>One, two.</p><svg><g><p>Three.</p><svg><text>no</text></svg>",
        "<body><p>One, two.</p><iframe src='x'><p>Three.</p>",
        "<body><svg><svg><text>no</text></svg><text>no</text></svg><p>One, two.</p><script>'<p>no</p>'</script><p>Three.</p>",
    ],
)
def test_unclosed_elements_hide_no_text(page):
    assert pages.main_text(page) == "One, two. Three."


def test_main_text_is_whole_without_an_article_element():
    # an invented page
    long = "This sentence, like all the others, is here to make the page long. " * 4
    parts = ["Title", *[f"{i} {long}".strip() for i in range(20)], "first item", "second item", "cell", "other cell", f"Quoted. {long}".strip(), "Part", f"Nested. {long}".strip(), "deep item"]
    title, *paragraphs = parts[:21]
    a, b, c, d, quote, part, nested, deep = parts[21:]
    page = (
        f"<body><div><ul><li><a>Start</a><li><a>Contact</a></ul></div><div><h1>{title}</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}"
        f"<ul><li>{a}<li>{b}</ul><table><tr><td>{c}<td>{d}</table><blockquote><p>{quote}</p></blockquote>"
        f"<div><h2>{part}</h2><div><p>{nested}</p><ol><li>{deep}</ol></div></div></div><div><span>Imprint</span></div></body>"
    )
    assert pages.main_text(page) == " ".join(parts)


SENTENCES = "This is a sentence of the article, and it runs on for a while. " * 3


@pytest.mark.parametrize(
    "page",
    [
        "<nav><a>Menu</a></nav><div class='content has-sidebar'>{}</div><div class=sidebar>Side.</div>",
        "<div class='ad-free'>{}</div><div class=ad>Buy, now.</div>",
        "<div class='post social-post'><article>{}</article></div><footer>All rights reserved.</footer>",
        "<form><ul class=menu><li><a>Menu</a></ul><div>{}</div><div id=comments><p>Never!</p></div></form>",
        "<div>{}</div><div id=comments>" + f"<article class=comment><p>{SENTENCES} Never!</p></article>" * 9 + "</div>",
        "<ul><li><a>Menu</a><li><a>Other</a></ul><div>{}</div>",
    ],
)
def test_names_of_wrappers_hide_no_article(page):
    # invented pages
    body = f"<h1>Title</h1><p>{SENTENCES}</p><p>Short.</p>"
    assert pages.main_text(f"<body>{page.format(body)}</body>") == f"Title {SENTENCES}Short."


def test_ratios_decide_what_stays():
    page = f"<body><nav><a>Menu</a></nav><article><p>{SENTENCES}</p></article><div><div>Imprint</div></div></body>"
    assert pages.main_text(page) == SENTENCES.strip()
    assert pages.main_text(page, threshold=0) == f"Menu {SENTENCES}Imprint"


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<div>x", "<svg <svg ' ", "<div><b>x</b></i>", "<script>", "</a "])
def test_broken_pages_take_time_in_proportion(piece):
    def seconds(n: int) -> float:
        start = time.process_time()
        pages.main_text(piece * (n // len(piece)))
        return time.process_time() - start

    assert seconds(800_000) < 12 * seconds(200_000) + 0.5
