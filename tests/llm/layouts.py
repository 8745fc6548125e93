"""Hand-written HTML test pages with layouts that do not appear in the training examples."""

TITLE = "The mill on the river"
FIRST_PARAGRAPH = (
    "The river rises in the hills north of the town and winds through meadows before it reaches "
    "the mill. A weir built by monks still holds back enough water to turn the wheel."
)
SECOND_PARAGRAPH = (
    "Few visitors come this far, although the path is level and shaded by willows. The miller's "
    "family sells flour on Saturdays, and will show the machinery to anyone who asks."
)
UNRELATED_PARAGRAPH = (
    "I walked there last spring with my two dogs and we all had a wonderful afternoon. The cafe "
    "across the bridge was closed, so bring your own lunch if you plan to stay long."
)
ARTICLE = f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"

_H1 = f"<h1>{TITLE}</h1>"
_H2 = f"<h2>{TITLE}</h2>"
_BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
_LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">World news</a><li><a href="/b">Shop</a></ul>'
_NAV = f"<nav>{_LINKS}</nav>"
_FOOTER = "<footer>&copy; 2021 The Valley Post</footer>"
_SIDEBAR = f'<div class="sidebar"><h3>About</h3><p>{UNRELATED_PARAGRAPH}</p></div>'
_COMMENTS = (
    f'<div class="comment"><p>{UNRELATED_PARAGRAPH} {UNRELATED_PARAGRAPH}</p></div>'
    * 12
)
_TEASER = f"<article><h2>A walk to the lake</h2><p>{UNRELATED_PARAGRAPH}</p></article>"

# The expected main text of every page is ARTICLE.
LAYOUTS = {
    "frame named after its sidebar": (
        f'{_NAV}<div class="layout has-sidebar"><article>{_H2}{_BODY}</article>{_SIDEBAR}</div>'
    ),
    "page-wide form": f'<form id="f1">{_NAV}<article>{_H2}{_BODY}</article>{_FOOTER}</form>',
    "page-wide form without landmarks": (
        f'<form><input type="hidden"><div id="top">{_LINKS}</div><div>{_H2}{_BODY}</div></form>'
    ),
    "category among the classes": (
        f'{_NAV}<article class="post category-social">{_H2}{_BODY}</article>{_FOOTER}'
    ),
    "tags as the only classes": f'{_NAV}<article class="tag-ads tag-menu">{_H2}{_BODY}</article>',
    "state among the classes": f'<div class="entry comments-open">{_H1}{_BODY}</div>{_FOOTER}',
    "comments longer than the article": (
        f'<div class="has-sidebar"><article>{_H1}{_BODY}</article>{_SIDEBAR}</div>'
        f'<div id="comments">{_COMMENTS}</div>'
    ),
    "long comments inside the frame": (
        f'<div class="page with-sidebar"><div>{_H1}{_BODY}</div><div>{_COMMENTS}</div></div>'
    ),
    "teaser after the post": f"<main><article>{_H1}{_BODY}</article>{_TEASER}</main>",
    "teaser before a post of the same rank": f"{_TEASER}<article>{_H2}{_BODY}</article>",
    "teaser longer than the post": (
        f'<article>{_H1}{_BODY}</article><article><h3><a href="/x">Next</a></h3>'
        f"<p>{UNRELATED_PARAGRAPH} {UNRELATED_PARAGRAPH} {UNRELATED_PARAGRAPH}</p></article>"
    ),
    "content and sidebar in one name": (
        f'<div class="content-sidebar-wrap"><main class="content">{_H1}{_BODY}</main>'
        f'<aside class="sidebar">{UNRELATED_PARAGRAPH}</aside></div>'
    ),
    "the post as a widget": (
        f'<div class="widget Blog"><div class="post"><h3>{TITLE}</h3><div class="post-body">{FIRST_PARAGRAPH}'
        f'<br><br>{SECOND_PARAGRAPH}</div></div></div><div class="widget Profile"><p>{UNRELATED_PARAGRAPH}</p></div>'
    ),
    "roles in place of elements": (
        f'<div role="banner"><h1>The Valley Post</h1></div><div role="navigation">{_LINKS}</div>'
        f'<div role="main">{_H2}{_BODY}</div><div role="complementary"><p>{UNRELATED_PARAGRAPH}</p></div>'
    ),
    "camel case": (
        f'<div id="mainNav">{_LINKS}</div><div id="storyBody">{_H1}{_BODY}</div>'
        f'<div id="readerComments"><p>{UNRELATED_PARAGRAPH}</p></div>'
    ),
    "words written as one": (
        f'<div id="leftsidebar"><p>{UNRELATED_PARAGRAPH}</p></div><div id="maincontent">{_H1}{_BODY}</div>'
    ),
    "block and element names": (
        f'<div class="c-story c-story--no-ads"><div class="c-story__head">{_H1}</div>'
        f'<div class="c-story__text">{_BODY}</div><div class="c-story__share">{_LINKS}</div></div>'
    ),
    "three misleading frames": (
        f'<div class="menu-closed"><div class="sticky-footer"><div class="no-ads">{_NAV}'
        f"<article>{_H2}{_BODY}</article></div></div></div>"
    ),
    "article in a modal": f'{_NAV}<div class="modal"><article>{_H1}{_BODY}</article></div>',
    "comments as articles in the article": (
        f"<article>{_H1}{_BODY}<section><h2>2 Comments</h2><article><p>{UNRELATED_PARAGRAPH}</p></article>"
        f"<article><p>{UNRELATED_PARAGRAPH}</p></article></section></article>"
    ),
    "a thread named discussion": (
        f'<article>{_H1}{_BODY}</article><section id="discussion"><ol>'
        + f"<li><cite>Kim</cite><p>{UNRELATED_PARAGRAPH}</p></li>" * 5
        + "</ol></section>"
    ),
    "long consent dialog first": (
        f'<div class="cookie-consent"><h2>Your choices</h2><p>{UNRELATED_PARAGRAPH}</p><p>{UNRELATED_PARAGRAPH}</p><p>{UNRELATED_PARAGRAPH}'
        f"</p><button>Agree</button></div><div>{_H1}{_BODY}</div>"
    ),
    "site name as the only h1": (
        f"<header><h1>The Valley Post</h1><p>News from the valley since 1921.</p></header>"
        f'<div class="col right-sidebar-layout"><article>{_H2}{_BODY}</article></div>'
    ),
    "newsletter box inside the article": (
        f'<article>{_H1}<p>{FIRST_PARAGRAPH}</p><div class="newsletter"><h3>Stay in touch</h3><p>{UNRELATED_PARAGRAPH}</p>'
        f"</div><p>{SECOND_PARAGRAPH}</p></article>"
    ),
    "related links inside the article": (
        f'<article>{_H1}{_BODY}<div class="related-reading">{_LINKS}</div></article>'
    ),
    "a widget around every paragraph": (
        f'<article><div class="widget-heading">{_H1}</div><div class="widget-editor"><p>{FIRST_PARAGRAPH}</p>'
        f'</div><div class="widget-editor"><p>{SECOND_PARAGRAPH}</p></div></article>'
    ),
    "ids on the blocks themselves": (
        f'<main><h1 id="navigation">{TITLE}</h1><p id="legal-basis">{FIRST_PARAGRAPH}</p>'
        f'<p class="share-price">{SECOND_PARAGRAPH}</p></main>'
    ),
    "nested tables": (
        f'<table><tr><td class="menu">{_LINKS}</td><td><table><tr><td><font size="5">{_H1}</font>'
        f'{_BODY}</td></tr></table></td><td class="ads">{UNRELATED_PARAGRAPH}</td></tr></table>'
    ),
}

# IDs of sections that are article content rather than boilerplate.
SECTION_IDS = (
    "discussion related-work navy-history replication socialism response-codes shareholders "
    "legal-status navigation market-share job-search advertising cookies-and-cakes"
).split()
