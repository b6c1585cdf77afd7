import numpy as np

from snaplog.llm.page_layouts import DROP, KEEP, labelled_page
from snaplog.llm.pages import choose_nodes, main_text, node_features, page_model, page_texts, parse_page
from snaplog.llm.trees import fit_trees

STORY = "<article><h1>The &amp; title</h1><p>First  line,\n with <b>bold</b> words.<p>Second, unclosed.<br><ul><li>One</li></ul></article>"
PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/a'>Home</a></li>"
    "<li><a href='/b'>News</a></li></ul></nav><div class='cookie-notice'>We use cookies.</div>" + STORY + "<script>var a = '</p>';</script>"
    "<aside class=sidebar><h3>Related</h3><a href=/c>Other story</a></aside><section id=comments><h3>Comments</h3><div><b>Ann</b>"
    "<p>I liked this article very much, thank you.</p></div></section><form><label>Mail</label><button>Subscribe</button></form>"
    "<footer>&copy; 2024 Example</footer></body></html>"
)


def test_trees_learn_a_rule():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(3000, 5))
    labels = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_trees(x[:2000], labels[:2000], trees=30)
    assert ((model.log_odds(x[2000:]) > 0) == (labels[2000:] == 1)).mean() > 0.95


def test_kept_nodes_lie_in_kept_nodes():
    nodes = [[0, 0, -1], [0, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 3]]
    assert choose_nodes(nodes, [-1.0, -1.0, 3.0, -5.0, 4.0]) == [True, True, True, False, False]


def test_pages(spark):
    rows = [(PAGE,), (None,), ("",), ("<p>",), (PAGE.replace(STORY, ""),), (PAGE[: PAGE.index("Second") + 3],), ("<div>" * 3000 + "x",)]
    found = [r.t for r in spark.createDataFrame(rows, "html string").select(main_text("html", page_model()).alias("t")).collect()]
    story = "The & title\nFirst line, with bold words.\nSecond, unclosed.\nOne"
    assert found[:5] == [story, "", "", "", ""]
    assert found[5] == "The & title\nFirst line, with bold words.\nSec"


def test_hidden_elements_left_open():
    whole = list(parse_page(PAGE).texts.values())
    assert "First line, with bold words." in whole
    for html in (
        PAGE.replace("</head>", ""),
        PAGE.replace("</head><body>", ""),
        PAGE.replace("</head>", "<noscript><link>"),
        PAGE.replace("<article>", "<div><object data=a><div>no</div>no</div><article>"),
        PAGE.replace("<article>", "<div><p><canvas>no</div><article>"),
        PAGE.replace("<article>", "<svg><g><svg><text>no</text></svg><text>no</text></g></svg><article>"),
    ):
        assert list(parse_page(html).texts.values()) == whole, html
    assert list(parse_page("<head><title>T</title>Words <b>only</b>").texts.values()) == ["Words only"]


def test_unseen_layouts():
    wrong = blocks = 0
    for seed in range(10_000, 10_200):
        page = parse_page(labelled_page(seed))
        for node, text in page.texts.items():
            page.nodes[node][4] -= text.count(KEEP) + text.count(DROP)
        kept = choose_nodes(page.nodes, page_model().log_odds(node_features([page])).tolist()) if page.nodes else []
        wrong += sum((KEEP in text) != kept[node] for node, text in page.texts.items())
        blocks += len(page.texts)
    assert wrong < 0.03 * blocks


def test_corpus(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for row in page_texts(spark, sf001).collect():
        html = pages[row.page_id]
        article = html[html.index("<article>") : html.index("</article>")]
        assert row.text == "\n".join(parse_page(article).texts.values()) and row.n_chars == len(row.text)
