"""Each operator on small built rows, against a brute-force answer, an exact round trip or planted cases."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from corvid.llm import byte_bpe, language, line_quality, main_text, packing, rules, shards, simhash, toxicity, vectors
from corvid.llm.components import connected_components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id bigint, text string, lang string, size int, score string, shard int"


def documents(spark, texts, lang=None):
    """Rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, lang and lang[i], 1, "x", 9) for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


ODD = [None, "", "   \n\t ", "word", "two words", "a  b \n\n c ", "don't  'll it's\r\n\n 12 ½ é́ ​日本語 ", prose(1, 9_000), prose(2, 60), prose(2, 60)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(5, 5), (7, None), (149, 200), (149, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in [*range(100, 150), 200]}


def test_covering_masks_miss_no_pair_within_the_radius():
    masks = [m % 2 ** 64 for m in simhash.covering_masks(2)]
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_near_duplicates_equal_all_pairs_comparison(spark):
    base = random.Random(3).getrandbits(64)
    values = [base ^ (1 << i) ^ (1 << j) for i in range(0, 12) for j in range(0, 12)] + [random.Random(i).getrandbits(64) for i in range(80)]
    values = sorted({v - 2 ** 64 if v >> 63 else v for v in values})
    links = simhash.link_fingerprints(spark.createDataFrame(list(enumerate(values)), "rep bigint, bits bigint"), 2)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if ((values[i] ^ values[j]) % 2 ** 64).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found.get(i, i) for i in range(len(values))] == group


def test_near_duplicates_on_odd_texts(spark):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, ODD)).collect()}
    assert len(rows) == len(ODD)
    assert [rows[i].bits for i in range(3)] == [0, 0, 0] and {rows[i].component_id for i in range(3)} == {0}
    assert rows[9].component_id == 8 and rows[7].component_id == 7
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_pieces_hold_the_tokenizers_ids_and_sequences_have_no_gaps(spark):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ODD + ["End.<|endoftext|> Now", "ÉTÉ, straße; We'LL see 42 (or so)!", "ΟΔΟΣ, İs J̌ K"] + [prose(i, 20 + 7 * i) for i in range(60)]
    pieces = packing.token_pieces(documents(spark, texts), path, capacity=500)
    ids: dict[int, list] = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r.start == sum(map(len, ids.setdefault(r.doc_id, []))) and r.length <= 500
        ids[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    assert {i: sum(p, []) for i, p in ids.items()} == {
        i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    packed = packing.pack_pieces(pieces.drop("ids"), 500, pieces_per_task=20).toPandas().sort_values(["sequence_id", "offset"])
    groups = packed.groupby("sequence_id")
    assert len(packed) == sum(map(len, ids.values()))
    assert (packed.offset == groups.length.cumsum() - packed.length).all() and groups.length.sum().max() <= 500
    in_one_task = len(packing.best_fit_decreasing(packed.length.to_numpy(), 500)[2])
    assert packed.sequence_id.nunique() <= in_one_task + 1
    assert packing.pack_pieces(pieces.drop("ids").limit(0), 500).count() == 0


def test_lengths_that_fill_no_sequence_are_packed_together_in_the_end(spark):
    lengths = 2 * np.random.default_rng(0).integers(51, 150, 1500)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id bigint, length bigint")
    packed = packing.pack_pieces(pieces, 501, pieces_per_task=100).toPandas()
    assert sorted(packed.doc_id) == list(range(1500)) and packed.groupby("sequence_id").length.sum().max() <= 501
    assert packed.sequence_id.nunique() <= len(packing.best_fit_decreasing(lengths, 501)[2]) + 7


def test_no_packing_needs_fewer_sequences_than_the_bound():
    rng = np.random.default_rng(0)
    for top in (20, 60, 100):
        lengths = rng.integers(1, top + 1, 200)
        _, _, room = packing.best_fit_decreasing(lengths, 100)
        assert packing.sequences_needed(lengths, 100) <= len(room)
    assert packing.sequences_needed(np.array([51, 52, 60]), 100) == 3
    assert packing.sequences_needed(np.array([34] * 5), 100) == 3


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark):
    import tiktoken
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, ODD).select("doc_id", byte_bpe.encoded("text", ranks).alias("ids"))
    for r in docs.withColumn("raw", byte_bpe.decoded("ids", ranks)).collect():
        text = ODD[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text) and bytes(r.raw) == text.encode()


def test_perfect_hash_finds_its_keys_and_no_others():
    values = {hashlib.md5(str(i).encode()).digest()[:5]: i for i in range(3_000)}
    table = byte_bpe.PerfectHash(values)
    assert sorted(table.values) == list(range(3_000)) and all(table.get(k) == v for k, v in values.items())
    assert table.get(b"absent") is None


def test_text_statistics(spark):
    text = "a b c x a b c\nsame line\n \nsame line\n#1 é|"
    row = rules.text_statistics(documents(spark, [text])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines, row.n_repeat_words) == (13, 27, 2, 4, 1, 6)
    empty = rules.text_statistics(documents(spark, [None, "", " \n "])).drop("doc_id").distinct().collect()
    assert [tuple(r) for r in empty] == [(0,) * 7]


def test_filters_on_the_verdict_run_over_long_texts(spark):
    text = " ".join(random.Random(3).choices("the cat of a dog house and tree".split(), k=5_000))
    verdict = rules.text_statistics(documents(spark, [text, prose(1, 300) + " the" * 40, None] * 4)).select("*", rules.passes(rules.RULES).alias("kept"))
    assert {r.doc_id % 3: (r.n_words, r.n_repeat_words > 4_000) for r in verdict.where("NOT kept AND n_repeat_words > 3").collect()} == {0: (5_000, True)}
    assert {r.doc_id % 3 for r in verdict.where("kept").collect()} == {1}


def test_repeated_words_equal_a_plain_count(spark):
    texts = [" ".join(random.Random(i).choices("abcd", k=i)) for i in range(60)]
    for r in rules.text_statistics(documents(spark, texts)).collect():
        words = texts[r.doc_id].split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_rules_use_no_python_and_no_shuffle(spark):
    stats = rules.text_statistics(spark.createDataFrame([(1, "x")], "doc_id bigint, text string").repartition(1))
    plan = stats.where(rules.passes(rules.RULES))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan.replace("PythonRDD", "") and plan.count("Exchange") <= 1


def test_shards_are_balanced_and_keep_small_groups_whole(spark):
    texts = [prose(i % 900, 5 + i % 50) for i in range(1_000)] + ["hot text"] * 900 + [None, ""]
    got = shards.balanced_shards(documents(spark, texts), 4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(texts) and sizes.sum() == sum(len((t or "").encode()) + 1 for t in texts)
    assert sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    split = got.groupby("text_crc32").shard.nunique()
    assert set(split[split > 1].index) <= {zlib.crc32(b"hot text")}
    assert shards.balanced_shards(documents(spark, []), 4).count() == 0
    for share, hot_shards in ((0.0, 3), (5.0, 1)):                  # the hot text has the bytes of over two of 40 shards
        cut = shards.balanced_shards(documents(spark, texts), 40, whole_group_share=share)
        assert cut.where(f"text_crc32 = {zlib.crc32(b'hot text')}").select("shard").distinct().count() in (hot_shards, hot_shards + (hot_shards > 1))


def test_shards_follow_running_totals(spark):
    texts = [prose(i, 3 + i % 40) for i in range(300)]
    order = sorted(range(300), key=lambda i: (zlib.crc32(texts[i].encode()), i))
    total, before, want = sum(len(t) + 1 for t in texts), 0, {}
    for i in order:
        want[i] = min(5 * before // total, 4)
        before += len(texts[i]) + 1
    assert {r.doc_id: r.shard for r in shards.balanced_shards(documents(spark, texts), 5).collect()} == want


def test_language_by_words_and_by_letters(spark):
    texts = ["the cat and the dog"] * 5 + ["le chat et le chien"] * 5 + [None, "123 !", "the thing", "chienne chatte"]
    lang = ["en"] * 5 + ["fr"] * 5 + [None] * 4
    docs = documents(spark, texts, lang)
    model = language.fit_languages(docs)
    found = [r.found for r in docs.select("doc_id", language.language("text", model).alias("found")).orderBy("doc_id").collect()]
    assert [f.lang for f in found] == ["en"] * 5 + ["fr"] * 5 + ["und", "und", "en", "fr"]
    assert all(0 <= f.score <= 1 for f in found)
    signs = documents(spark, ["½", "12 ²", "Ⅷ ①", "", "_"]).select(language.language("text", model)["lang"].alias("l"))
    assert {r.l for r in signs.collect()} == {"und"}
    nothing = language.fit_languages(docs.limit(0))
    assert docs.select(language.language("text", nothing)["lang"].alias("l")).distinct().collect()[0].l == "und"


def test_line_quality_learns_junk_lines(spark):
    good = [prose(i, 30) + ".\n" + prose(i + 500, 25) + "." for i in range(60)]
    junk = [prose(i, 20) + ".\n" + "### $$$ " * 20 for i in range(60)]
    docs = documents(spark, good + junk + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(121, None)], "doc_id bigint, quality int")
    model = line_quality.fit_line_quality(docs, labels)
    score = [r.s for r in docs.select("doc_id", line_quality.line_quality("text", model).alias("s")).orderBy("doc_id").collect()]
    assert min(score[1:60:2]) > 0.5 > max(score[61:120:2]) and all(0 <= s <= 1 for s in score)
    assert line_quality.fit_line_quality(docs, labels.limit(0)).score([None, "x"]).tolist() == [0.5, 0.5]


def test_toxicity_learns_stems_and_marks_them(spark):
    # "grobble..." stands for an insult; it is made up for the test.
    clean = [prose(i, 40) for i in range(150)]
    toxic = [prose(i + 900, 20) + f" grobble{'abcdefgh'[i % 8]} " + prose(i + 1_900, 20) for i in range(150)]
    docs = documents(spark, clean + toxic + [None, "", "You Grobblezz!"])
    labels = spark.createDataFrame([(i, int(i >= 150)) for i in range(0, 300, 2)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = docs.select("doc_id", toxicity.toxicity("text", model).alias("t")).orderBy("doc_id").collect()
    score = [r.t.score for r in rows]
    assert max(score[1:150:2]) < 0.3 < min(score[151:300:2]) and max(score[300:302]) < 0.3 < score[302]
    assert [tuple(s) for s in rows[302].t.spans] == [(4, 13)]
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score({}, 0) == 0.0


def test_classifiers_learn_from_long_and_empty_texts(spark):
    # "grobble" stands for an insult; it is made up for the test.
    long = [prose(i, 700) + (" grobble " if i % 2 else " ") + prose(i + 50, 700) for i in range(40)]
    lines = [("\n".join(prose(i * 99 + j, 8) + "." for j in range(600)) if i % 2 else "### $$$ $$$ %%%\n" * 600) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)], "doc_id bigint, toxic int, quality int")
    scores = lambda texts, column: [r.s for r in documents(spark, texts).select("doc_id", column.alias("s")).orderBy("doc_id").collect()]
    found = scores(long, toxicity.toxicity("text", toxicity.fit_toxicity(documents(spark, long), labels))["score"])
    assert max(found[::2]) < 0.3 < min(found[1::2])
    found = scores(lines, line_quality.line_quality("text", line_quality.fit_line_quality(documents(spark, lines), labels)))
    assert max(found[::2]) < 0.5 < min(found[1::2])
    empty = documents(spark, [" "] * 20 + ["!"] * 20)
    assert toxicity.fit_toxicity(empty, labels).score({}, 0) == 0.5
    assert 0 <= line_quality.fit_line_quality(empty, labels).score([None])[0] <= 1


def test_marginals_equal_enumeration_of_all_labellings():
    from itertools import product

    from corvid.llm.chain import ChainModel
    rng = np.random.default_rng(2)
    model, x = ChainModel(np.array([0.7, -0.4, 0.2]), 1.3), rng.standard_normal((9, 2))
    fields, want = model.fields(x), []
    for part in (slice(0, 1), slice(1, 9)):
        labellings = np.array(list(product((0, 1), repeat=len(fields[part]))))
        weight = np.exp(labellings @ fields[part] + 1.3 * (labellings[:, 1:] * labellings[:, :-1]).sum(axis=1))
        want += (weight @ labellings / weight.sum()).tolist()
    assert model.marginals(x, np.array([1, 8])) == pytest.approx(want)


def test_messages_over_gaps_equal_the_whole_chain():
    from corvid.llm.chain import ChainModel
    model = toxicity.ToxicityModel({})
    model.chain = ChainModel(np.array([1.1, 0.4, 0.3, -4.0]), 1.7)
    evidence = [0.0] * 300
    evidence[3], evidence[4], evidence[150], evidence[299] = 5.0, 3.0, 6.0, 2.0
    e = np.array(evidence)
    every = model.chain.marginals(np.column_stack([e, np.append(0, e[:-1]), np.append(e[1:], 0)]), np.array([300]))
    for i, odds in model.marginal_odds(evidence).items():
        assert 1 / (1 + np.exp(-odds)) == pytest.approx(every[i], abs=1e-9)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><a href=/>Home</a> Site</header>
<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav><div class="cookie-notice">We use cookies on this site, as every site does today.</div>
<article><h1>A &amp; B</h1><p>First <b>para</b>graph,&nbsp; with   text.<p>Short.</p><div class="ad">Buy this very good thing now, it is the best of all things.</div>
<script>var t = "</p>";</script><p>Last words of the article.</p><form>Your mail <input name=q></form></article>
<section class="comments"><article class="comment"><p>I read this whole text and found it to be a good one.</p></article></section>
<aside>Read also what others have read on this site in this week.</aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    want = "A & B\nFirst paragraph, with text.\nShort.\nLast words of the article."
    plain = "<div>" + "".join(f"<p>{prose(i, 40)}.</p>" for i in range(4)) + "</div><ul><li><a href=x>more</a><li><a href=y>less</a></ul>"
    pages = spark.createDataFrame([(0, PAGE), (1, None), (2, ""), (3, plain), (4, "<p")], "page_id bigint, html string")
    found = [r.t for r in pages.select("page_id", main_text.main_text("html").alias("t")).orderBy("page_id").collect()]
    assert found == [want, "", "", "\n".join(prose(i, 40) + "." for i in range(4)), ""]


ARTICLE = [prose(i, 40) + "." for i in range(4)]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in ARTICLE)


@pytest.mark.parametrize("page", [
    '<div class="has-sidebar"><article>{}</article></div>',
    '<article class="post comments-open">{}</article>',
    '<article class="post category-advertising">{}</article>',
    '<div class="sidebar-wrapper"><main>{}</main></div>',
    '<div class="elementor-top-section"><div class="elementor-widget elementor-widget-text"><div class="elementor-widget-container">{}</div></div></div>',
    '<form id="page-form"><div class="vendor-overlay">{}</div></form>',
])
def test_names_of_page_wide_wrappers_do_not_cost_the_article(page):
    around = '<nav><a href="/">Home</a></nav>', f'<div class="comment-list"><article class="comment-body">{prose(9, 60)}.</article></div>'
    assert main_text.article_text(page.format(PARAGRAPHS).join(around)) == "\n".join(ARTICLE)


@pytest.mark.parametrize("page, want", [
    ('<main class="overflow-hidden"><p>{}</p></main>', "{}"),
    ('<article><p>{} <a href="/hidden-gems">gems</a> follow.</p></article>', "{} gems follow."),
    ('<article><div hidden><div>One</div> two</div><p>{} <span style="color:red; display:none">three <span>four</span> five</span> six.</p></article>', "{} six."),
    ('<article><p>{} <span hidden>seven</p><p hidden>eight<p>Nine.</article>', "{}\nNine."),
])
def test_only_hidden_elements_are_left_out_and_whole(page, want):
    assert main_text.article_text(page.format(ARTICLE[0])) == want.format(ARTICLE[0])


@pytest.mark.parametrize("page", [
    "<aside><table>" + "<tr><td>Cell" * 100 + "</table></aside><div><p>{}</p></div>",
    "<nav><table><tbody>" + "<tr><td><p>Cell<td><b>Cell</b>" * 100 + "</nav><div><p>{}</p></div>",
    '<div class="comments">' + "<section>Said" * 100 + "</div><div><p>{}</p></div>",
])
def test_boilerplate_ends_at_its_closing_tag_however_much_is_open(page):
    assert main_text.article_text(page.format(ARTICLE[0])) == ARTICLE[0]


@pytest.mark.parametrize("unread", [
    '<datalist><option value="a"><option value="b"></datalist>',
    '<select><option>One<option>Two</select>',
    '<svg width="9" viewBox="0 0 9 9"/>',
    '<svg><title>Icon</title><style/><g><path d="M0"/></g><foreignObject><p>Drawn</p></foreignObject>',
    '<div><button>Go<button>Stop</div>',
    '<iframe src="a">',
])
def test_elements_without_a_closing_tag_do_not_cost_the_text_after_them(unread):
    page = f"<article><p>{ARTICLE[0]}</p>{unread}<p>{ARTICLE[1]}</p><select><option>Last</option></select><svg></svg><p>{ARTICLE[2]}</p></article>"
    assert main_text.article_text(page) == "\n".join(ARTICLE[:3])
    assert main_text.article_text(page + "<script>let open = 1; <p>" + ARTICLE[3]) == "\n".join(ARTICLE[:3])


@pytest.mark.parametrize("short", ["Short one.", "So"])
def test_short_paragraph_between_adverts_stays_with_its_siblings(short):
    advert = '<div class="ad">Buy this very good thing now, it is the best of all things.</div>'
    page = f"<div><p>{ARTICLE[0]}</p>{advert}<p>{short}</p>{advert}<p>{ARTICLE[1]}</p></div>"
    assert main_text.article_text(page) == "\n".join([ARTICLE[0], short, ARTICLE[1]])


@pytest.mark.parametrize("page, want", [
    ("<div><p>{0}</p><ul><li>Two eggs<li>Milk<li>One onion</ul><p>{1}</p></div>", "{0}\nTwo eggs\nMilk\nOne onion\n{1}"),
    ("<div><p>Rain today.</p></div>", "Rain today."),
    ("<article><header><h1>Rain</h1></header><p>{0}</p><form><h3>Join our mailing list</h3></form><p>{1}</p></article>", "Rain\n{0}\n{1}"),
    ('<article><p>{0}</p><section id="user-comments"><p>I read this whole text and liked it.</p></section></article>', "{0}"),
])
def test_short_lines_stay_while_forms_and_comments_go(page, want):
    assert main_text.article_text(page.format(*ARTICLE)) == want.format(*ARTICLE)


def test_minimum_cut_costs_no_more_than_any_labelling():
    rng = random.Random(5)
    for _ in range(30):
        lean = [rng.uniform(-2, 2) for _ in range(8)]
        ties = [(i, j, rng.uniform(0, 1)) for i in range(8) for j in range(i) if rng.random() < 0.4]
        cost = lambda kept: sum(abs(x) for x, k in zip(lean, kept) if k != (x > 0)) + sum(w for a, b, w in ties if kept[a] != kept[b])
        best = min(cost([bool(m >> i & 1) for i in range(8)]) for m in range(256))
        assert cost(main_text.minimum_cut(lean, ties)) == pytest.approx(best)


@pytest.mark.parametrize("rows_per_task, group_at_once", [(8_000, 500), (8_000, 100), (150, 150)])
def test_near_vectors_equal_all_pairs(spark, rows_per_task, group_at_once):
    rng = np.random.default_rng(1)
    dense = rng.standard_normal(16) + 0.1 * rng.standard_normal((400, 16))
    loose = dense[:40] + 0.9 * rng.standard_normal((40, 16))
    rows = np.vstack([dense, loose, rng.standard_normal((300, 16)), np.repeat(dense[:1] * 2, 20, axis=0)])
    given = [(i, [float(x) for x in r], i) for i, r in enumerate(rows)]
    given += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [], 0)]
    table = spark.createDataFrame(given, "vec_id bigint, embedding array<float>, links int")
    got = vectors.near_vectors(table, rows_per_task=rows_per_task, group_at_once=group_at_once).toPandas().set_index("vec_id")
    units = rows.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.95
    assert (got.n_links.loc[range(len(rows))].to_numpy() == near.sum(axis=1) - 1).all()
    first = np.arange(len(rows))
    for _ in range(20):
        first = np.where(near, first, len(rows)).min(axis=1)
    assert (got.component_id.loc[range(len(rows))].to_numpy() == first).all()
    assert (got.loc[list(range(900, 905))].n_links == 0).all() and got.loc[list(range(900, 905))].kept.all()
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_trees_with_more_leaves_than_the_sample_could_shape(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((1_000, 16))
    rows = np.vstack([base, base + 0.03 * rng.standard_normal(base.shape)])
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    nodes = spark.createDataFrame([(i, r.tobytes()) for i, r in enumerate(rows)], "id long, unit binary")
    links = {frozenset(r) for r in vectors.forest_links(nodes, 0.95, sample=20, rows_per_task=20).collect()}
    near = rows @ rows.T >= 0.95
    want = {frozenset((i, i + 1_000)) for i in range(1_000) if near[i, i + 1_000]}
    assert len(want) > 900 and len(want & links) > 0.97 * len(want)
