"""Operators on small made-up documents, compared with plain definitions; odd rows included.

Credentials and archive marks in these texts are invented for the tests.
"""

import hashlib
import os
import time
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import decontaminate, extraction, fingerprints, language, ngram_join, packing, quality, secret_scan, shards, warc
from adpulse.llm.arrays import slices
from adpulse.llm.sampling import least_hashed
from adpulse.llm.tokens import Encoder

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abdeilnorstu"), RNG.integers(2, 9))) for _ in range(400)]


def prose(count):
    return " ".join(RNG.choice(WORDS, count))


BASE = prose(120)
TEXTS = [None, "", "  \n", "one", "ONE", "two words", BASE, BASE.upper(), BASE + " tail", BASE.replace(" ", "\n", 40), prose(4000), "x" * 50_000, "!!! ???",
         *(" ".join([*BASE.split()[:k], "new", *BASE.split()[k + 1:]]) for k in range(0, 120, 9)), *(prose(int(n)) for n in RNG.integers(1, 200, 30)), "don't 'll é 🙂 日本  \n\n x", "end<|endoftext|> of it"]


@pytest.fixture(scope="module")
def docs(spark):
    """Every row has more columns, some named like those the operators make."""
    rows = [(k, text, ["en", "fr", None][k % 3], 0.5, 7) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, size int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def by_id(rows):
    return {row.doc_id: row for row in rows.collect()}


def test_every_operator_takes_an_empty_table(spark, docs, tokenizer):
    none = docs.where("doc_id < 0")
    assert ngram_join.overlap_classes(spark, none)[0].count() == 0
    assert shards.shard_documents(none).count() == 0
    assert packing.pack_documents(spark, none, tokenizer).count() == 0
    assert secret_scan.secret_spans(spark, none).count() == 0
    assert fingerprints.fingerprints(spark, none).count() == 0
    assert language.fit(none) is None
    assert {row.lang_pred for row in language.identify(docs, None).collect()} == {"und"}
    benchmark = docs.selectExpr("doc_id as item_id", "text")
    assert decontaminate.benchmark_spans(none, benchmark).count() == 0
    assert {row.n_hit for row in decontaminate.benchmark_spans(docs, benchmark.where("false")).collect()} == {0}


def test_similarity_classes_equal_brute_force(spark, docs):
    sets = {}
    for number, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets[number] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {number: number for number in sets}
    for _ in sets:
        for one, first in sets.items():
            for two, second in sets.items():
                if first and second and 100 * len(first & second) >= 75 * len(first | second):
                    least[one] = least[two] = min(least[one], least[two])
    got = by_id(ngram_join.overlap_classes(spark, docs)[0])
    assert {k: (row.n_shingles, row.component_id) for k, row in got.items()} == {k: (len(sets[k]), least[k]) for k in sets}


def test_shared_shingles_come_out_alike_for_any_batch_size():
    key = np.sort(RNG.integers(0, 60, 300))
    tag = RNG.integers(0, 9, 300)
    order = np.lexsort((tag, key))
    whole = pa.RecordBatch.from_arrays([pa.array(key[order]), pa.array(tag[order]), pa.array(np.ones(300, np.int32))], ["key", "tag", "size"])

    def run(step):
        found = pa.Table.from_batches(ngram_join._shared_keys(whole.slice(k, step) for k in range(0, 300, step)))
        return sorted(map(tuple, zip(*(found.column(name).to_pylist() for name in ("key", "set_id", "lead")))))

    members = defaultdict(set)
    for k, t in zip(key.tolist(), tag.tolist()):
        members[k].add(t)
    assert len(run(300)) == sum(len(x) for x in members.values() if len(x) > 1)
    assert run(300) == run(1) == run(7)


@pytest.mark.parametrize("total", [*range(1, 40), 1000, 4099])
def test_shuffle_is_a_permutation(spark, total):
    if total > 12 and total % 13 and total < 1000:
        return
    moved = sorted(row.n for row in shards.permuted(spark.range(total).toDF("n"), "n", total, 5).collect())
    assert moved == list(range(total))


def test_shards_are_even_and_repeatable(spark, docs):
    first, again = (sorted(map(tuple, shards.shard_documents(rows, 4).collect())) for rows in (docs, docs.repartition(7)))
    assert first == again
    for shard in range(4):
        assert sorted(row[4] for row in first if row[3] == shard) == list(range((len(TEXTS) - shard + 3) // 4))
    assert {row[0]: (row[1], row[2]) for row in first} == {k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in enumerate(TEXTS)}


def test_packed_ids_are_those_of_the_tokenizer(spark, docs, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    rows = packing.pack_documents(spark, docs, tokenizer, capacity=256).collect()
    for number, text in enumerate(TEXTS):
        own = sorted((row for row in rows if row.doc_id == number), key=lambda row: row.piece)
        ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in own]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(row.length == 256 for row in own[1:])
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_packing_is_close_to_the_bound():
    counts = {int(k): int(v) for k, v in zip(range(1, 1024), RNG.integers(0, 300, 1023))}
    plan = packing.plan_packing(counts, 1024)
    used = max(sequence + last - first for _, first, last, sequence, _ in plan)
    alone = sum(count for length, count in counts.items() if length > 512)  # no two of these share a sequence
    assert used <= 1.01 * max(sum(k * v for k, v in counts.items()) / 1024, alone) + 1


def test_benchmark_hits_equal_brute_force(spark, docs):
    items = [(1, " ".join(BASE.split()[20:45])), (2, BASE.upper()), (3, "two words"), (4, None), (5, "..."), (5, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))

    phrases = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            phrases[tuple(own[k:k + 10])].add(str(item))
    for block in (decontaminate.BLOCK_WORDS, 10):
        got = by_id(decontaminate.benchmark_spans(docs, benchmark, block_words=block))
        for number, text in enumerate(TEXTS):
            own, hit, names = words(text), set(), set()
            for phrase, found in phrases.items():
                for k in range(len(own) - len(phrase) + 1):
                    if tuple(own[k:k + len(phrase)]) == phrase:
                        hit.update(range(k, k + len(phrase)))
                        names |= found
            assert (got[number].n_words, got[number].n_hit, got[number].item_ids) == (len(own), len(hit), sorted(names))
            assert sum(len(words(text[span.start:span.end])) for span in got[number].spans) == len(hit)


def test_secrets_are_found_and_masked(spark):
    key = hashlib.sha256(b"made up").hexdigest()
    texts = [f"é token = '{key[:40]}' end", "secret: abc", "AKIA" + "Q7" * 9, f"see Zq8{key[:9]}Xw-K3v9TtR5yBm2LpNc7 here", None, "", prose(300), "API-KEY=hidden1 apikey=hidden2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {k: [(x.kind, x.start, x.end) for x in row.spans] for k, row in by_id(secret_scan.secret_spans(spark, docs)).items()}
    assert spans[0][:2] == [("assign", 2, 51), ("hex", 11, 51)]
    assert spans[2][0] == ("access", 0, 22)
    assert [x[0] for x in spans[3]] == ["random"]
    assert spans[1] == spans[4] == spans[5] == spans[6] == []
    assert spans[7] == [("assign", 16, 30)]
    row = spark.sql("select 'ab cd ef' as text, array(named_struct('start', 1L, 'end', 4L), named_struct('start', 3L, 'end', 5L)) as spans")
    assert row.select(secret_scan.masked("text", "spans")).first()[0] == "a[secret] ef"


def test_language_is_learned(spark):
    kinds = {"aa": "lorem ba ", "bb": "xyq kuz "}
    rows = [(k, "".join(RNG.choice(kinds[name].split(" ")) + " " for _ in range(60)), name) for k, name in enumerate(["aa", "bb"] * 60)]
    model = language.fit(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    got = by_id(language.identify(spark.createDataFrame([*rows[80:], (999, "12 !", "aa"), (998, None, "aa")], "doc_id long, text string, lang string"), model))
    assert all(got[k].lang_pred == name for k, _, name in rows[80:])
    assert got[999].lang_pred == got[998].lang_pred == "und"


def test_quality_model_learns_an_interaction():
    features = RNG.random((4000, len(quality.FEATURES)))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    score = quality.train(features[:3000], labels[:3000]).score(features[3000:])
    assert ((score > 0.5) == labels[3000:]).mean() > 0.9
    assert np.isfinite(quality.train(features[:0], labels[:0]).score(features[:5])).all()
    for _, data, offsets in slices(pa.RecordBatch.from_arrays([pa.array(TEXTS)], ["text"]), "text"):
        assert np.isfinite(quality.measure(data, offsets)).all()


def test_unlabelled_documents_keep_all_lettered_texts(spark, docs):
    want = {number for number, text in enumerate(TEXTS) if any(map(str.isalpha, text or ""))}
    for rows in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        assert {row.doc_id for row in corpus_pipeline.keep_languages(spark, rows, "").collect()} == want


def test_one_near_copy_stays_whatever_the_ids(spark):
    other, last = prose(80), prose(90)
    rows = [(5, BASE), (5, BASE), (5, BASE + " tail"), (None, BASE), (7, BASE), (7, last), (None, other), (None, other), (5, prose(70))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert len(kept) == 4 and {(7, last), (None, other), rows[-1]} < {tuple(row) for row in kept}
    assert sum(row.doc_id == 5 and row.text.startswith(BASE) for row in kept) == 1


def test_archives_come_back_with_quoted_records(spark, workdir):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    big = "x" * 900 + inner * 3 + "é" * 400
    pages = [(1, "http://a", inner), (2, None, None), (3, "u\r\nX: y", big), (4, "ü", big), (5, "", inner[:-4]), (6, "q", "WARC/1.1\r\n"), (8, "z", "p" * 999), (9, "z", "p" * 999)]
    warc.write_archive(spark, spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{workdir}/archive")
    got = {row.page_id: row for row in warc.read_archive(spark, f"{workdir}/archive").collect()}
    assert got.keys() == {page[0] for page in pages}
    assert (got[3].record_type, got[3].refers_to, got[4].record_type) == ("revisit", 4, "response")
    assert all(bytes(got[number].payload) == (html or "").encode() for number, _, html in pages if number != 3)


def test_main_text_leaves_out_what_surrounds_it():
    page = ("<html><head><title>{0}</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=x>Home</a><li>News</ul></nav><div class=\"ad\">Buy this now.</div>"
            "<{1}><h1>{0} &amp; more</h1><p><b>First</b> part,\n   with <i>marks</i>.<p>Second part of it.<div class='comments'><p>Nice!</div></{1}><footer>&copy; us</footer>")
    weights = extraction.learn([page.format(prose(6), "article") for _ in range(20)])
    want = "Title & more\nFirst part, with marks.\nSecond part of it."
    assert extraction.main_text(page.format("Title", "article"), weights) == want
    assert extraction.main_text("", weights) == extraction.main_text("<p></p>", {}) == ""
    assert extraction.main_text("just words", {}) == "just words"


def test_main_text_survives_wrappers_named_after_boxes():
    page = "<html><head><title>T</title>{0}<nav>Home News</nav>{2}<h1>Title</h1><p>First part of it.<p>Second part of it.{3}<div class=related>{4}More</div>{1}"
    weights = extraction.learn([page.format("<body>", "", "<article>", "</article>", "") for _ in range(20)])
    for before, after in [("<body class='has-sidebar'>", ""), ("</head><body class=no-sidebar>", ""), ("</head><body><form id=f>", "</form>"),
                          ("</head><body><div class='page with-nav'>", "</div>"), ("</head><body><div id=share-page><form>", "</form></div>")]:
        for mark, end, teaser in [("<article>", "</article>", "<article>Other</article>"), ("<main class=with-nav>", "</main>", ""), ("<div>", "</div>", ""), ("<header><h1>Site</h1></header><div class='has-sidebar'>", "</div>", "")]:
            assert extraction.main_text(page.format(before, after, mark, end, teaser), weights) == "Title\nFirst part of it.\nSecond part of it."


def test_article_keeps_parts_whose_names_only_sound_like_boxes():
    page = "<body><nav>Home News</nav><article>{}<p>First part of it.</p></article><footer>&copy; us</footer>"
    weights = extraction.learn([page.format("<h1>Title here</h1>") for _ in range(20)])
    for part in ("<h2 id=related-work>Kept</h2>", "<section id='notice-period'><p>Kept</p></section>", "<p class=share-price>Kept</p>", "<h2 id='social'>Kept</h2>", "<header><h1>Kept</h1></header>"):
        assert extraction.main_text(page.format(part), weights) == "Kept\nFirst part of it."
    for box in ("<section id=comments>Gone</section>", "<div class='x related-posts'>Gone</div>", "<div class=comment-list><p>Gone</div>", "<aside>Gone</aside>"):
        assert extraction.main_text(page.format(box), weights) == "First part of it."


def test_stray_tags_cost_no_more_than_others():
    page = "<article>" + "<div>" * 60_000 + "text" + "</p>" * 60_000 + "</article>"
    began = time.process_time()
    assert extraction.main_text(page, {}) == "text"
    assert time.process_time() - began < 5


def test_extraction_of_a_table(spark):
    html = "<body><nav>Home</nav><article><p>Some words here.</p></article>"
    pages = spark.createDataFrame([(1, "u", html), (1, "u", html), (2, None, None), (3, "u", ""), (None, "u", html)], "page_id long, url string, html string")
    found = extraction.extract(pages.withColumn("text", F.lit(1)).withColumn("order", F.lit("x")))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "u", "Some words here."), (1, "u", "Some words here."), (2, None, ""), (3, "u", ""), (None, "u", "Some words here.")], key=str)
    assert extraction.extract(pages.limit(0)).count() == 0


def test_sample_is_the_same_for_any_partitioning(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, -1, id) as id", "if(id % 100 = 0, 'few', null) as g").withColumn("order", F.xxhash64("id"))
    expected = {g: sorted({row["order"] for row in rows.collect() if row["g"] == g})[:50] for g in ("few", None)}
    for parts in (1, 7):
        drawn = least_hashed(rows.repartition(parts), "order", 50, "g")
        assert {g: [row["order"] for row in drawn if row["g"] == g] for g in ("few", None)} == expected
    assert len(least_hashed(rows, "order", 100_000)) == rows.select("id").distinct().count() and least_hashed(rows.limit(0), "order", 5) == []


def test_main_text_goes_on_after_boxes_and_into_lists():
    frame = "<html><body><nav><ul>" + "<li><a href=x>Home</a></li>" * 30 + "</ul></nav>{}<footer>&copy; us</footer>"
    weights = extraction.learn([frame.format(f"<article><h1>{prose(4)}</h1><p>{prose(60)}</p></article>") for _ in range(20)])
    box = f"<div class=newsletter><p>{prose(200)}</p><ul><li>{prose(3)}</li></ul></div><form><div>{prose(50)}</div></form>"
    for mark in ("article", "main", "div"):
        short_end = f"<{mark}><h1>Title</h1><p>{BASE}</p>{box}<p>The end.</p><ul><li>One</li><li>Two</li></ul></{mark}>"
        assert extraction.main_text(frame.format(short_end), weights) == f"Title\n{BASE}\nThe end.\nOne\nTwo"
        short_lead = f"<{mark}><h1>Title</h1><p>Lead.</p>{box}<p>{BASE}</p></{mark}>"
        assert extraction.main_text(frame.format(short_lead), weights) == f"Title\nLead.\n{BASE}"


def test_prefix_hashes_compare_spans_and_texts(spark, docs):
    one, two = fingerprints.Prefixes("xxabcdefgh"), fingerprints.Prefixes("abcdeZ")
    assert one.spans(2, 7) == two.spans(0, 5) and one.common_extension(2, two, 0) == 5
    assert fingerprints.likeness(one.fingerprint(), one.fingerprint()) == 1
    got, order = by_id(fingerprints.fingerprints(spark, docs)), sorted(range(len(TEXTS)), reverse=True)
    for number, after in zip(order, [*order[1:], order[0]]):
        text, third = TEXTS[number] or "", len(TEXTS[number] or "") // 3
        edited = text[:len(text) - third] + (TEXTS[after] or "")[:third]
        assert got[number].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[number].near_next <= 1 and (len(text) < 100 or got[number].near_edited > 0.5)


def test_texts_with_scattered_edits_are_alike():
    def likeness(one, two):
        return fingerprints.likeness(fingerprints.Prefixes(one).fingerprint(), fingerprints.Prefixes(two).fingerprint())

    for size in (200, 20_000):
        words = prose(size).split()
        edited = " ".join("changed" if k % 50 == 3 or k == size - 2 else word for k, word in enumerate(words))
        assert likeness(" ".join(words), edited) > 0.6
        assert likeness(" ".join(words), " ".join(words[size // 2:] + words[:size // 2])) > 0.8
        assert likeness(" ".join(words), prose(size)) < 0.1
    assert likeness("a" + "x" * 5000 + "b", "c" + "x" * 5000 + "d") > 0.9
    assert likeness("", "x") == 0


def test_encoder_cuts_like_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    plain, own = Tokenizer.from_file(tokenizer), Encoder(tokenizer)
    texts = ["".join(RNG.choice(list("ab'stre1 \n\té½!日🙂"), 40)) for _ in range(400)] + ["<|endoftext|>", "a <|endoftext|>b", "<|endoftext|><|endoftext|> !", "<|endof", "text|>", " <|endoftext|"]
    for _, data, offsets in slices(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]), "text"):
        ids, bounds = own.encode(data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain.encode(text, add_special_tokens=False).ids for text in texts]
