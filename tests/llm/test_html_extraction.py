"""Tests for HTML main text extraction. All sites and reader comments are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook import runtime
from closebook.llm.dom import parse
from closebook.llm.html_extraction import extract_main_text
from closebook.llm.wrappers import main_texts
from tests.llm.corpus import PAGES_SCHEMA, prose
from tests.support import assert_rows_equal, create_df

MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
LEGAL_TEXT = prose("legal", 300)

LAYOUTS = {
    "semantic": """<!DOCTYPE html><head><title>{title}</title><script>var end = "</p>";</script>
        <style>p {{margin: 0}}</style></head><header><h1>The Site</h1></header>
        <nav><ul>{menu}</ul></nav><!-- <p>old</p> --><div class="ad">{teaser}</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{teaser}</aside>
        <form><label>Mail</label></form></article><section id="comments">{comments}</section></main>
        <footer>{legal}</footer>""",
    "opaque names": """<div class="q1"><ul>{menu}</ul></div><div class="zz"><p>{legal}</p></div>
        <div class="k"><div class="m"><h1>{title}</h1><div class="r">{slogan}</div>{body}
        <p>Tell your friends.</p></div><div class="w"><p>{teaser}</p></div></div>
        <div class="u">{comments}</div>""",
    "no names": """<div>{menu}</div><div><p>{legal}</p></div><div><h1>{title}</h1></div>
        <div>{body}</div><div><h3>3 Comments</h3>{comments}</div><div><p>{slogan}</p></div>""",
    "nested": """<div class="post"><header><h1>{title}</h1><p>{slogan}</p></header>
        <div class="text">{body}</div><div class="share">{slogan}</div></div>
        <section><h2>Related stories</h2><p>{teaser}</p></section>""",
    "tagged": """<div><p>{legal}</p></div><article class="tag-social"><h1>{title}</h1>
        <section>{body}</section></article><article><p>{teaser}</p></article>""",
    "table": """<form class="with-sidebar"><table><tr><td>{legal}<tr><td>{menu}
        <td><h1>{title}</h1>{body}<td><a href="/next">{teaser}</a></table></form>""",
}


def story(page_id):
    paragraphs = [prose(f"{page_id}.{i}", 40) for i in range(2 + page_id % 4)]
    return [prose(f"title {page_id}", 6), *paragraphs]


def page(layout, page_id, blocks=None):
    title, *paragraphs = blocks or story(page_id)
    comments = (
        f'<div class="c"><div class="n">Reader {i}</div><p>{prose(f"c{page_id}.{i}", 45)}</p></div>'
        for i in range(page_id % 9)
    )
    return LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu=MENU,
        legal=LEGAL_TEXT,
        slogan=prose(f"slogan {page_id % 3}", 8),
        teaser=prose(f"teaser {page_id}", 15),
        comments="".join(comments),
    )


def extract_main_texts(htmls):
    return main_texts([parse(html) for html in htmls])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_separates_article_from_boilerplate(layout):
    result = extract_main_texts(page(layout, page_id) for page_id in range(12))
    assert result == ["\n\n".join(story(page_id)) for page_id in range(12)]


def test_handles_mixed_layouts_on_one_host():
    result = extract_main_texts(
        page(layout, page_id) for page_id, layout in enumerate([*LAYOUTS] * 7)
    )
    assert result == [
        "\n\n".join(story(page_id)) for page_id in range(7 * len(LAYOUTS))
    ]


def test_generated_class_names_do_not_break_alignment():
    def make_page_with_unique_classes(page_id):
        html = page("opaque names", page_id)
        return re.sub(
            r'class="(\w+)"',
            lambda match: f'class="{chr(97 + page_id) * 3}{match[1]}"',
            html,
        )

    assert not any(
        LEGAL_TEXT in text or not text
        for text in extract_main_texts(map(make_page_with_unique_classes, range(12)))
    )


def test_boilerplate_with_opaque_class_names_is_detected_only_by_alignment():
    assert LEGAL_TEXT in extract_main_texts([page("opaque names", 0)])[0]
    assert (
        LEGAL_TEXT
        not in extract_main_texts([page("opaque names", 0), page("opaque names", 1)])[0]
    )


def test_duplicate_articles_and_shared_paragraphs_are_not_boilerplate():
    near_duplicates = [[*story(0), f"Update {page_id}."] for page_id in range(20)]
    shared_line_stories = [
        [*story(page_id), *["A common line."] * (page_id % 3)]
        for page_id in range(1, 9)
    ]
    for stories in (
        near_duplicates,
        [story(0)] * 5,
        near_duplicates * 4 + shared_line_stories,
    ):
        result = extract_main_texts(
            page("semantic", i, blocks) for i, blocks in enumerate(stories)
        )
        assert result == ["\n\n".join(blocks) for blocks in stories]


def test_blocks_are_decoded_trimmed_and_kept_in_order():
    html = """<article><h1> A &amp;\n B</h1>loose<p><b>bo</b>ld&#33;<br>next<p>&lt;p&gt; &eacute;
        <span hidden>no</span><button>no</button><ul><li>one<li>two <a href=x>2</a></ul>
        <section><h2>Part</h2><blockquote><p>quoted</p></blockquote></section>
        <table><tr><td>a<td>b</table><div style="display: none"><p>no</div>end<br><br>last"""
    blocks = [
        "A & B",
        "loose",
        "bold! next",
        "<p> é",
        "one",
        "two 2",
        "Part",
        "quoted",
        "a",
        "b",
    ]
    assert extract_main_texts([html]) == ["\n\n".join([*blocks, "end", "last"])]


def test_preserves_all_text_in_very_deep_and_wide_dom_trees():
    names = [prose(seed, 3).replace(".", "") for seed in range(5000)]
    wide = "<article>" + "".join(
        f'<div class="{name}"><p>{name}</div>' for name in names
    )
    deep = "<article>" + "<div>" * 5000 + "bottom"
    assert extract_main_texts([wide, wide, deep]) == [
        *["\n\n".join(names)] * 2,
        "bottom",
    ]


@pytest.mark.parametrize("piece", ["<a ", "<!--", "<a b='", "<script>", "&#99999", "9"])
def test_parses_unterminated_markup_in_one_pass(piece):
    assert extract_main_texts([f"<p>start &#{piece * 200_000}"])[0].startswith("start")


TAGS = "div p li td tr table h1 a svg section article nav header main br span script".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<![x",
    "<!--",
    "&#",
    *"<a ",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join), max_size=4
    )
)
def test_handles_arbitrary_malformed_html(htmls):
    assert [text.strip() for text in extract_main_texts(htmls)] == extract_main_texts(
        htmls
    )


def test_extracts_text_for_every_row_when_large_host_is_split(spark):
    hosts = {
        "big": ("opaque names", 150),
        "small": ("table", 4),
        "lone": ("semantic", 1),
    }
    cases = [
        (
            f"http://{host}.example.org/{page_id}",
            page(layout, page_id),
            "\n\n".join(story(page_id)),
        )
        for host, (layout, n_pages) in hosts.items()
        for page_id in range(n_pages)
    ]
    cases += [
        (None, None, ""),
        ("no host", "plain  text", "plain text"),
        ("", "<nav>x</nav>", ""),
    ]
    rows = list(enumerate(cases)) + [(None, cases[-4])] * 200
    pages = create_df(
        spark, [(i, url, html) for i, (url, html, _) in rows], PAGES_SCHEMA
    )
    result = extract_main_text(pages, cohort_pages=30)
    assert_rows_equal(result, [(i, url, text) for i, (url, _, text) in rows])


def make_pages_df(spark, sites):
    rows = [
        (page_id, f"http://{host}.example.org/", html)
        for host, htmls in enumerate(sites)
        for page_id, html in enumerate(htmls)
    ]
    return create_df(spark, rows, PAGES_SCHEMA)


@pytest.mark.parametrize("cohort_pages", [1, 64])
def test_rare_layout_on_large_host_is_inferred_from_all_its_pages(spark, cohort_pages):
    htmls = [
        page("semantic" if page_id % 100 else "opaque names", page_id)
        for page_id in range(600)
    ]
    result = extract_main_text(make_pages_df(spark, [htmls]), cohort_pages).select(
        "page_id", "text"
    )
    assert_rows_equal(
        result, [(page_id, "\n\n".join(story(page_id))) for page_id in range(600)]
    )


def test_distributed_extraction_matches_local_extraction(spark):
    near_duplicates = [[*story(0), f"Update {page_id}."] for page_id in range(20)]
    shared_line_stories = [
        [*story(page_id), *["A common line."] * (page_id % 3)]
        for page_id in range(1, 60)
    ]
    sites = [
        *([page(layout, page_id) for page_id in range(12)] for layout in LAYOUTS),
        [page(layout, page_id) for page_id, layout in enumerate([*LAYOUTS] * 7)],
        [page("semantic", i, blocks) for i, blocks in enumerate(near_duplicates)],
        [
            page("semantic", i, blocks)
            for i, blocks in enumerate(near_duplicates * 4 + shared_line_stories)
        ],
        [
            page("opaque names", i).replace('ss="', f'ss="{chr(97 + i) * 3}')
            for i in range(12)
        ],
    ]
    expected = [
        (page_id, f"http://{host}.example.org/", text)
        for host, htmls in enumerate(sites)
        for page_id, text in enumerate(extract_main_texts(htmls))
    ]
    assert_rows_equal(
        extract_main_text(make_pages_df(spark, sites), cohort_pages=3), expected
    )


def test_only_selected_blocks_remain_in_scratch_space(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(runtime, "_shared_root", lambda spark: str(tmp_path))
    original_cleanup_conf = spark.conf.get(runtime._SHUFFLE_CLEANUP)
    htmls = [page("semantic", page_id) for page_id in range(4)]
    result = extract_main_text(make_pages_df(spark, [htmls])).select("page_id", "text")
    scratch_columns = [
        spark.read.parquet(str(path)).columns for path in tmp_path.iterdir()
    ]
    assert scratch_columns == [["page", "kept"]]
    assert spark.conf.get(runtime._SHUFFLE_CLEANUP) == original_cleanup_conf
    assert_rows_equal(
        result, [(page_id, "\n\n".join(story(page_id))) for page_id in range(4)]
    )
