import math
import random

from auditlake.llm import main_text

SCHEMA = "page_id long, url string, html string"


def texts(spark, rows):
    return {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_frames_without_telling_names_are_found_by_comparing_pages(spark):
    # made-up pages whose frame is known only from its repetition
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    mottos = [f"motto {i}" for i in range(4)]
    rows, expected = [], {}
    for i in range(300):
        paragraphs = [" ".join(word() for _ in range(9)) for _ in range(rng.randint(1, 4))] + [rng.choice(mottos)]
        body = "".join(f"<p>{p}" for p in paragraphs)
        html = f"<html><body><div class=top><div>Home</div><div>{rng.choice(mottos)}</div></div><div class=text>{body}</div><div>Imprint of a.example</div>"
        rows.append((i, f"http://A.example/{i}", html))
        expected[i] = "\n".join(paragraphs)
    assert texts(spark, rows) == expected


def test_single_pages_go_by_names(spark):
    # made-up pages, each alone on its host
    pages = {
        1: ("<header>Site</header><main><h1>A &amp; B&nbsp;C</h1><p>One<br>two <b>th</b>ree<p>Four</main><aside>More</aside>", "A & B C\nOne two three\nFour"),
        2: ('<article><header><h1>T</h1></header>x<form><p>Your name</form><div class="post-comments"><p>Nice!</div></article>', "T\nx"),
        3: ('<p>a</p><script>var t="</p><p>no";</script><!-- <p>no --><style>p{}</style>b &lt;p&gt; &am', "a\nb <p> &am"),
        4: ("<ul><li>a<li>b <i>c</i></ul></div></b>d<td>e", "a\nb c\nd\ne"),
        5: ("", ""),
        6: (None, ""),
        7: ("no markup\n\n at\tall", "no markup at all"),
        8: ("<article>" + "<div>" * 3000 + "deep", "deep"),
        9: ("<p>long " * 30_000, "\n".join(["long"] * 30_000)),
    }
    rows = [(i, f"https://h{i}.example/", html) for i, (html, _) in pages.items()] + [(10, None, "<p>x"), (None, "no host", "<p>y")]
    assert texts(spark, rows) == {i: text for i, (_, text) in pages.items()} | {10: "x", None: "y"}


def test_one_article_under_many_addresses_stays(spark):
    html = "<nav>Home</nav><article><p>The same text</article><footer>Imprint</footer>"
    assert set(texts(spark, [(i, f"http://a.example/{i}", html) for i in range(200)]).values()) == {"The same text"}


def test_importance_is_entropy_by_pages(spark):
    counts = [("page", 0, 8), ("content", 1, 4), ("content", 2, 4), ("layout", 3, 8)]
    rows = spark.createDataFrame([(1, False, *row) for row in counts], "path long, side boolean, kind string, value long, n long")
    assert math.isclose(main_text.importance(rows, ["path"]).first().importance, math.log(2) / math.log(8))


def test_repeated_rows_and_other_columns(spark):
    rows = [(1, "http://a.example", "<article>x</article>", "clash", 3)] * 2
    pages = spark.createDataFrame(rows, SCHEMA + ", text string, host int")
    assert [tuple(r) for r in main_text.main_text(pages).collect()] == [(1, "http://a.example", "x")] * 2
    assert main_text.main_text(pages.limit(0)).count() == 0
