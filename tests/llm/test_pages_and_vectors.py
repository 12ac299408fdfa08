"""Page texts and nearest vectors on small tables made for the test."""

import numpy as np

from versedex.llm import neighbours, wrappers


def test_nearest_against_brute_force(spark):
    points = np.random.default_rng(2).normal(size=(1200, 16))
    points[100:160] = points[100]  # copies, which tie
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), shard=500).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = points @ points[query]
        order = [i for i in np.lexsort((np.arange(1200), -scores)) if i != query][:20]
        near = near.sort_values("rank")
        assert near["rank"].tolist() == list(range(1, 21)) and np.allclose(near["score"], scores[near["vec_id"]])
        hits += len(set(order) & set(near["vec_id"]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 60 * 20
    few = neighbours.nearest(table.limit(3), table.filter("vec_id = 0"))
    assert few.count() == 2
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_every_candidate_of_small_tables_is_found():
    generator = np.random.default_rng(5)
    for _ in range(300):
        points = generator.normal(size=(int(generator.integers(2, 22)), 8)) * generator.choice([1, 1, 5])
        found = neighbours.Graph(points).search(np.pad(points, ((0, 0), (0, 1))).astype(np.float32), neighbours.BEAM)
        assert all(set(row[row >= 0]) == set(range(len(points))) for row in found)


def test_more_neighbours_than_the_usual_beam_holds(spark):
    points = np.random.default_rng(3).normal(size=(900, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    other = spark.createDataFrame([(7, [1.0] * 3)], "vec_id long, embedding array<double>")  # of another length
    found = neighbours.nearest(table, table.filter("vec_id = 5").union(other), k=200)
    assert found.groupBy("query_id").count().collect() == [(5, 200)]


def test_repeats_and_options_become_groups():
    one, two = (wrappers.template(f"<div><h2>a</h2><p>b</p>{extra}</div>")
                for extra in ("<h2>c</h2><p>d</p>", "<ul><li>x</li></ul>"))
    (group,) = one[0][3]
    assert group[:2] == ["", "+"] and [n[0] for n in group[3]] == ["h2", "p"]
    merged = wrappers.align(one, two)[0][3]
    assert any(n[0] == "ul" and n[1] == "?" for n in merged)


def test_main_text_without_an_article_element(spark):
    page = ('<html><head><title>t</title></head><body><div class="side-bar menu">m</div><h1>Title &amp; {0}</h1>'
            "<p>Text\n {0}<br>more</p><div>Same on all</div><div id=comments><p>me too</p></div><script>'</p>'</script></body>")
    rows = [(i, "http://a.example/x", page.format(f"n{i}")) for i in range(8)] + [(8, None, None), (9, "odd", "a < b <b>c")]
    found = {r.page_id: r.text for r in wrappers.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title & n3\n\nText n3 more" and found[8] == "" and found[9] == "a < b c"
    assert len(found) == 10
    assert wrappers.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_text_of_one_page_and_of_copies_stays(spark):
    page = "<body><h1>Title {0}</h1><p>Text {0}</p>{1}<div>Same on all</div></body>"
    rows = [(i, "http://a.example/", page.format(i, "<blockquote>Only here</blockquote>" * (i == 3))) for i in range(8)]
    rows += [(10 + i, "http://b.example/", "<body><h1>One</h1><p>text</p></body>") for i in range(8)]
    found = {r.page_id: r.text for r in wrappers.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\n\nText 3\n\nOnly here" and found[4] == "Title 4\n\nText 4"
    assert {found[10 + i] for i in range(8)} == {"One\n\ntext"}


def test_headings_named_after_their_words_stay():
    page = ('<article><h2 id="related-work">Related work</h2><p class="share-price">Up</p><section id="search-results">Found'
            '</section><div class="related-posts">More</div><p class="share">Send</p></article>')
    assert wrappers.main_text(page, "[]", 1) == "Related work\n\nUp\n\nFound"


def test_quotes_in_tags_and_articles_within_the_article():
    page = ("<article><header><h1>Head</h1></header><p don't>Hello world</p><p title=\"a>b\">It's fine</p>"
            '<article class="comment"><p>me too</p></article><article class="teaser related"><p>Next</p></article>'
            '<p title="open>End</p></article>')
    assert wrappers.main_text(page, "[]", 1) == "Head\n\nHello world\n\nIt's fine\n\nEnd"


def test_template_text_inside_the_article_is_dropped(spark):
    page = "<body><article><h1>Title {0}</h1><p>By <b>{0}</b></p><div>Read our rules</div><p>Text {0}</p></article></body>"
    rows = [(i, "http://a.example/", page.format(i), "x") for i in range(8)]
    rows += [(10 + i, "http://b.example/", page.format(1).replace("Text 1", f"Text {i}"), "x") for i in range(8)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string, template string"))
    assert found.columns == ["page_id", "url", "html", "template", "text"]
    found = {r.page_id: r.text for r in found.collect()}
    assert found[3] == "Title 3\n\nBy 3\n\nText 3"
    assert found[13] == "Title 1\n\nBy 1\n\nRead our rules\n\nText 3"  # near copies keep what they share
