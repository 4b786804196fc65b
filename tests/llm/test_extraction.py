import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayflow.llm import lstm
from strayflow.llm.block_features import BlockFeatureExtractor
from strayflow.llm.extraction import (
    extract_main_text,
    extract_page_texts,
    train_labeller,
)
from strayflow.llm.markup import parse_page
from strayflow.llm.queries import page_articles, read_table
from tests.llm.corpus import collect_by_id, get_executed_plan, generate_text

# Synthetic site layouts, none of which appear in the labeller's training data.
SITES = {
    "semantic": """<header><h1>{site}</h1><nav>{menu}</nav></header><main><article><header><h1>{headline}</h1></header>
        {paragraphs}</article><section id=comments><h2>{short}</h2><article><p>{other}</p></article><article><p>{other}
        </article></section></main><aside><p>{other}</aside><form><p>{short}<input></form>
        <footer><p>{short}</footer>""",
    "named": """<div class=cookie-bar>{short}</div><div id=top class=siteHeader><ul class=main-menu>{menu}</ul></div>
        <div id=content><div class="post hentry"><h1>{headline}</h1>{paragraphs}<div class=ad-slot>{short}</div>
        <div class=comment-list><p>{other}</p></div></div><div class=sidebar-right><p>{other}</p></div></div>
        <div id=page-footer>{short}</div>""",
    "opaque": """<div class=x1><ul>{menu}</ul></div><div class=x2>{short}</div><div class=x3>
        <div class=x4><h1>{headline}</h1>{paragraphs}</div><div class=x5><h3>{site}</h3>
        <div><div>{site}</div><p>{other}</p></div><div><div>{site}
        </div><p>{short}</p></div></div></div><div class=x6><h3>{site}</h3><ul>{menu}</ul></div><div>© {short}</div>""",
    "table": """<table><tr><td colspan=2>{site}<tr><td><ul>{menu}</ul><td><h1>{headline}</h1>{lines}
        <tr><td colspan=2>© {short}</table>""",
    "state classes": """<div class="layout has-sidebar"><nav><ul>{menu}</ul></nav><article class="post comments-open">
        <h1>{headline}</h1>{paragraphs}</article><div class=sidebar><p>{other}</p></div></div><footer>{short}""",
    "flat": """<ul>{menu}</ul><h1>{headline}</h1>{paragraphs}<hr><div><small>© {short}</small></div>""",
    "grid": """<div class=navbar><a href=/>{site}</a></div><div class=container><div class=row><div class=col-md-8>
        <h1>{headline}</h1>{paragraphs}</div><div class=col-md-4><div class=card><h5>{site}</h5><p>{other}</p></div>
        <div class=card><ul>{menu}</ul></div></div></div></div><div class="py-5 bg-dark"><p>© {short}</p></div>""",
    "all in a form": """<form method=post><div class=top><ul>{menu}</ul></div><div class=content><h1>{headline}</h1>
        {paragraphs}</div><div class=footer>{short}</div></form>""",
    "cluttered article": """<article><h1>{headline}</h1><aside><p>{other}</p></aside>{paragraphs}
        <div class=advert><p>{other}</p></div><form><label>{short}</label><button>Go</button></form>
        <footer><p>{short}</p></footer><section class=comments><p>{other}</p><p>{other}</p></section></article>""",
}


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return train_labeller(read_table(spark, str(data_root / "sf0.01"), "pages"))


def extract_article_text(markup: str) -> str:
    blocks = re.split(
        r"</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def make_site_page(layout: str, seed: int) -> tuple[str, str]:
    headline = generate_text(6, seed)
    paragraphs = [
        generate_text(25 + 9 * i, f"{seed} {i}") + "." for i in range(3 + seed % 4)
    ]
    parts = {
        "site": generate_text(2, -seed),
        "short": generate_text(9, f"s{seed}"),
        "other": generate_text(40, f"o{seed}") + ".",
    }
    parts["menu"] = "".join(
        f"<li><a href='/{entry}'>{generate_text(1, entry)}</a>" for entry in range(5)
    )
    parts["lines"] = "<br><br>".join(paragraphs)
    body = layout.format(
        headline=headline,
        paragraphs="".join(f"<p>{text}</p>" for text in paragraphs),
        **parts,
    )
    return f"<title>{headline}</title><body class=has-sidebar>{body}", "\n".join(
        [headline, *paragraphs]
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d<p>e &amp;lt; &#233;\n\tf", ["a bc", "d", "e &lt; é f"]),
        ("<script>x='</p><p>'</SCRIPT ><style>p{}</style>t<!-- <p>no --> u", ["t u"]),
        (
            "<div title='a>b'>1 < 2</div></div></p>rest<hr>more<p",
            ["1 < 2", "rest", "more"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("&#" + "9" * 5000 + "; <script>never closed", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;=\"' x!-",
                "<p",
                "<a href",
                "</div>",
                "<div class=",
                "<li>",
                "<title>",
            ]
        )
    )
)
def test_features_are_finite_for_arbitrary_markup(fragments):
    page = parse_page("text" + "".join(fragments))
    assert np.isfinite(BlockFeatureExtractor().features([page])).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    parameters = {
        name: values.astype(float)
        for name, values in lstm.init_parameters(4, 3, 2, rng).items()
    }
    features = rng.normal(size=(14, 4))
    labels = rng.random(14) < 0.5

    def loss(name: str, delta: np.ndarray) -> float:
        logits = lstm.BiLstmPass(
            parameters | {name: parameters[name] + delta}, features, lengths
        ).logits
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    for name, gradient in (
        lstm.BiLstmPass(parameters, features, lengths).gradients(labels).items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (loss(name, delta) - loss(name, -delta)) / 2, rel=1e-5
        )


def test_lstm_uses_bidirectional_context():
    rng, examples = np.random.default_rng(0), []
    for _ in range(700):
        start, end = sorted(rng.choice(12, 2, replace=False))
        features = np.column_stack(
            [np.arange(12) == start, np.arange(12) == end]
        ).astype(np.float32)
        examples.append((features, np.isin(np.arange(12), [start - 1, end + 1])))
    parameters = lstm.train(examples[:600], epochs=10, seed=0)
    for features, labels in examples[600:]:
        assert np.array_equal(
            lstm.BiLstmPass(parameters, features, np.array([12])).logits > 0, labels
        )


def test_extracts_exact_article_from_unseen_pages(spark, data_root, labeller):
    pages = read_table(spark, str(data_root / "sf0.1"), "pages")
    rows_by_id = collect_by_id(extract_main_text(pages, labeller), "page_id")
    assert [
        page.page_id
        for page in pages.collect()
        if rows_by_id[page.page_id].text != extract_article_text(page.html)
    ] == []


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_from_unseen_layouts(labeller, site, request):
    if site in ("flat", "grid"):
        request.applymarker(
            pytest.mark.xfail(
                reason="with some training samples, an unnamed footer or sidebar is kept"
            )
        )
    markups, articles = zip(
        *(make_site_page(SITES[site], seed) for seed in range(1, 41))
    )
    extracted_texts = extract_page_texts(
        [parse_page(markup) for markup in markups], labeller, BlockFeatureExtractor()
    )
    assert (
        np.mean([text == article for text, article in zip(extracted_texts, articles)])
        >= 0.9
    )


def test_handles_edge_case_and_very_long_pages(spark, labeller):
    paragraphs = [generate_text(12, seed) + "." for seed in range(4000)]
    long_html = f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Imprint"
    rows = [
        (0, None, None),
        (1, "u", ""),
        (2, "u", "<div>" * 5000),
        (3, "u", long_html),
        (1, "u", ""),
        (None, "u", "<"),
    ]
    schema = "page_id long, url string, html string, text string"
    pages = spark.createDataFrame([(*row, "clash") for row in rows], schema)
    extracted_df = extract_main_text(pages, labeller)
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert [row.text for row in extracted_df.collect()][:5] == [
        "",
        "",
        "",
        "\n".join(paragraphs),
        "",
    ]
    assert (
        extract_main_text(
            pages.limit(0), train_labeller(pages.limit(0), templates=20, epochs=1)
        ).count()
        == 0
    )


def test_query_reports_length_in_code_points(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    pages = read_table(spark, data_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, extract_article_text(page.html)) for page in pages
    ]
    assert sorted(map(tuple, page_articles(spark, data_dir).collect())) == sorted(
        (*row, len(row[2])) for row in expected
    )
