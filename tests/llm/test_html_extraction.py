"""Tests for main-text extraction from synthetic HTML pages, including malformed ones."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hailgrid.llm.html_blocks import extract_text_blocks
from hailgrid.llm.html_extraction import extract_main_text, suffix_array
from hailgrid.workspace import create_small_dataframe
from tests.llm.corpus import generate_text

SINGLE_PAGES = {
    None: "",
    "": "",
    "plain  text, 1 < 2 &amp; 3 > 2": "plain text, 1 < 2 & 3 > 2",
    "<P>un<B>bro</B>ken<br>line</P><p>next": "unbroken line next",
    "&lt;p&gt;&#233;&#x1F600;&amp;amp;": "<p>é😀&amp;",
    '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p>yes': "yes",
    '<p title="a > b" class=\'x\'>quoted</p></div></b><p>cut <a href="of': "quoted cut",
    '<pre>x = 1 <span class="comment"># one</span></pre>': "x = 1 # one",
    "<p>before<script>never closed": "before",
    f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
    "<nav><ul><li>Home<li>News</ul></nav><footer>Imprint</footer>": "",
    "<header>Site</header><article><header><h1>Title</h1>By someone</header><p>Body"
    "<aside>Also</aside><form>Name<button>Go</button></form><footer>Tags</footer></article>"
    "<p>After": "Title Body",
    '<body class="sidebar"><div class="has-sidebar"><main><p>Body<div class="ad-slot">Buy</div>'
    '<p hidden>x</p><p style="display: none">y</p></main><div id="sidebar">More</div>': "Body",
    '<article>Body <span class="promo">buy</span> goes on</article><section id="comments">'
    "<article>First!</article></section>": "Body goes on",
    '<div><a href="/">Home</a> <a href="/n">News</a></div><div><p>A long paragraph<p><a>Source</a>'
    '</div><div role="navigation">Next</div>': "A long paragraph Source",
}


def extract_texts(spark, pages, **options):
    rows = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    pages = create_small_dataframe(spark, rows, "page_id LONG, url STRING, html STRING")
    return [row.text for row in sorted(extract_main_text(pages, **options).collect())]


def non_semantic_page(article: str, site: str = "site") -> str:
    """Build a page with a menu, a notice and an article, but no semantic markup."""
    menu = "".join(f"<li>{word}" for word in generate_text(f"{site} menu", 9).split())
    notice = generate_text(f"{site} notice", 90)
    return f"<div><ul>{menu}</ul></div><div>{notice}</div><div><p>{article}</div>"


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 70))
def test_suffix_array_matches_naive_sort(tokens, depth):
    order, ranks = suffix_array(np.array(tokens, np.uint64), depth)
    prefixes = [tuple(tokens[i : i + depth]) for i in range(len(tokens))]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]


@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#;! -", "p", "a", "script", "<!--", "9" * 5000])
    )
)
def test_arbitrary_input_yields_stripped_non_empty_blocks(parts):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_text_blocks("".join(parts))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "</b>",
        "<a ",
        '<a b="',
        "<!--",
        "<",
        "&",
        "<p class=no-",
        "<form><article><h1>",
    ],
)
def test_large_malformed_pages_parse_in_linear_time(piece):
    assert len(list(extract_text_blocks(piece * 200_000))) <= 1


def test_pages_without_host_are_extracted_from_markup_only(spark):
    assert extract_texts(spark, [(None, html) for html in SINGLE_PAGES]) == list(
        SINGLE_PAGES.values()
    )


def test_article_wrapper_is_not_treated_as_boilerplate(spark):
    body = generate_text("body", 60)
    content = f"<h1>Title</h1><p>{body}</p>"
    pages = [
        f"<body><form><nav>Home</nav><article>{content}</article><footer>Imprint</footer></form>",
        f'<form><div id="menu">Home</div><div>{content}</div><button>Send</button></form>',
        f'<a>Skip</a><div class="page sidebar-right"><article>{content}</article>'
        '<div class="sidebar">More</div></div>',
        f'<article class="post large-header">{content}<div class="share">Tell others</div></article>',
    ]
    assert extract_texts(spark, [(None, page) for page in pages]) == [
        f"Title {body}"
    ] * len(pages)


def test_boilerplate_with_heading_is_not_treated_as_article_wrapper(spark):
    body = generate_text("body", 90)
    teaser = f"<article><h1>Also</h1>{generate_text('teaser', 60)}</article>"
    pages = {
        "<form><h1>Sign in</h1>Name</form>": "",
        f"<aside>{teaser}</aside>": "",
        f'<div class="comments">{teaser}</div>': "",
        f"<form hidden>{teaser}</form>": "",
        f'<div class="sidebar">{teaser}</div><div>{body}</div>': body,
        f'<div class="sidebar">{teaser}</div><article>Brief</article>': "Brief",
    }
    assert extract_texts(spark, [(None, page) for page in pages]) == list(
        pages.values()
    )


@pytest.mark.parametrize("pages", [2, 30])
def test_detects_non_semantic_template_by_repetition_across_shards(spark, pages):
    articles = [generate_text(n, 60) for n in range(pages)]
    urls = ["https://Site.example/a", "http://user@site.example:8080/b?c#d"]
    site_pages = [
        (urls[n % 2], non_semantic_page(article)) for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, site_pages, shard_bytes=300) == articles


def test_non_semantic_page_keeps_title_and_nested_containers_but_drops_comments(spark):
    title, first, second, third, advert, comment = (
        generate_text(n, 25) for n in range(6)
    )
    body = "".join(f"<div>{paragraph}</div>" for paragraph in (first, second, third))
    page = f"<div>{advert}</div><div><h1>{title}</h1></div><div>{body}</div><div>{comment}</div>"
    assert extract_texts(spark, [("//site.example", page)]) == [
        f"{title} {first} {second} {third}"
    ]


@pytest.mark.parametrize(
    "box", ["<div><p>{}</div>", "<section><div>{}</div></section>"]
)
def test_preserves_article_split_across_containers_even_if_republished(spark, box):
    # Pages 0 and 1 have the same article.
    articles = [
        [generate_text(f"{max(n, 1)} {size}", size) for size in (300, 250)]
        for n in range(4)
    ]
    notice, pages = generate_text("notice", 50), []
    for n, (first, second) in enumerate(articles):
        texts = [first, notice, second] if n == 3 else [first, second, notice]
        containers = "".join(map(box.format, texts))
        pages.append(
            (
                "//site.example",
                f"<div>{containers}</div><div>{generate_text(f'aside {n}', 60)}</div>",
            )
        )
    assert extract_texts(spark, pages) == [" ".join(parts) for parts in articles]


def test_boilerplate_detection_is_scoped_to_host(spark):
    pages = [
        (f"https://{name}.example/", non_semantic_page(generate_text(name, 200)))
        for name in "ab"
    ]
    assert all(
        generate_text("site notice", 90) in text for text in extract_texts(spark, pages)
    )


def test_preserves_republished_articles(spark):
    articles = [generate_text(max(n, 2), 60) for n in range(12)]
    assert (
        extract_texts(
            spark, [("//site.example", non_semantic_page(a)) for a in articles]
        )
        == articles
    )
    mirrors = [("//mirror.example", f"<article>{articles[0]}</article>")] * 12
    assert extract_texts(spark, mirrors) == [articles[0]] * 12


def test_removes_site_wide_boilerplate_from_article_element_but_keeps_quotes(spark):
    boilerplate = generate_text("appeal", 21)
    quote = generate_text("quote", 21)
    articles = [
        [generate_text(n, 60), quote] if n < 4 else [generate_text(n, 60)]
        for n in range(12)
    ]
    pages = [
        f"<article><p>{'<p>'.join(parts)}<p>{boilerplate}</article>"
        for parts in articles
    ]
    texts = extract_texts(
        spark, [("https://site.example/", page) for page in pages], shard_bytes=2000
    )
    assert texts == [" ".join(parts) for parts in articles]


def test_detects_notice_after_variable_length_prefix(spark):
    articles = [generate_text(n, 60) for n in range(16)]
    notice = generate_text("notice", 40)
    pages = [
        (
            "//site.example",
            f"<article><p>{article}<p>{generate_text(-n, n % 8)} {notice}</article>",
        )
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, shard_bytes=2000) == articles


@pytest.mark.parametrize(
    "folder, frame", [("blog", ""), ("news", "<div><nav>Home</nav>")]
)
def test_removes_section_or_template_notice_but_keeps_quotes(spark, folder, frame):
    notice = generate_text("notice", 21)
    quote = generate_text("quote", 21)
    articles = [
        [generate_text(n, 60), quote] if n % 2 else [generate_text(n, 60)]
        for n in range(20)
    ]
    pages = [
        (
            (
                f"//site.example/{folder}/{n}",
                f"{frame}<article><p>{'<p>'.join(parts)}<p>{notice}",
            )
            if n < 14
            else (f"//site.example/news/{n}", f"<article><p>{'<p>'.join(parts)}")
        )
        for n, parts in enumerate(articles)
    ]
    assert extract_texts(spark, pages, shard_bytes=4000) == [
        " ".join(parts) for parts in articles
    ]


def test_duplicate_rows_count_as_one_page(spark):
    row = (1, "https://site.example/", non_semantic_page(generate_text(1, 200)))
    pages = create_small_dataframe(
        spark, [row, row], "page_id LONG, url STRING, html STRING"
    )
    assert [page.n_repeated_blocks for page in extract_main_text(pages).collect()] == [
        0,
        0,
    ]
