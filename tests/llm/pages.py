"""Synthetic, hand-labelled HTML pages that mimic the output of common website platforms.

Article text is delimited by « and ». These pages are held out from model training.
"""

import html
import re

ANNOTATED_PAGES = {
    "blog": """<title>Sharpening a chisel - Bench Notes</title><body class="single has-sidebar">
        <a class="skip-link" href="#content">Skip to content</a>
        <header id="masthead" class="site-header"><p class="site-title"><a href="/">Bench Notes</a>
        <p class="site-description">Slow work with hand tools</p><nav class="main-navigation"><ul>
        <li class="menu-item"><a href="/">Home</a><li class="menu-item"><a href="/me">About</a></ul>
        </nav></header><div id="content" class="site-content"><main id="main">
        <article class="post type-post hentry"><header class="entry-header">
        <h1 class="entry-title">«Sharpening a chisel»</h1></header><div class="entry-content">
        <p>«A dull edge tears the fibres that a <em class="term">keen</em> one would slice, so the
        stones come out before any joint is cut.»</p>
        <h2 id="the-flat-side">«The flat side»</h2>
        <p>«Lay the back on the coarse stone and rub until the scratches reach both corners.»</p>
        <ol><li>«Coarse stone»<li>«Fine stone»<li>«Leather strop»</ol>
        <div class="sharedaddy sd-sharing"><h3>Share this:</h3><a href="/t">Post it</a></div></div>
        <footer class="entry-footer">Posted in <a href="/tools">Tools</a></footer></article>
        <div id="comments" class="comments-area"><h2>Two replies</h2><ol class="comment-list">
        <li class="comment"><p>I have been doing this the wrong way round for twenty years.</p>
        </ol></div></main><aside id="secondary" class="widget-area"><h2>Recent</h2>
        <a href="/saws">Setting a saw</a></aside></div><footer id="colophon">Made by hand</footer>""",
    "paper": """<title>Faster lookups in sorted tables</title><nav><a href="/">Journal</a>
        <a href="/issues">Issues</a></nav><article><h1>«Faster lookups in sorted tables»</h1>
        <section id="introduction"><h2>«1 Introduction»</h2><p>«Sorted tables are read far more
        often than they are written, so the cost of one lookup decides the cost of the whole.»</p>
        </section><section id="related-work"><h2>«2 Earlier studies»</h2><p>«Others have laid the
        keys out by level<sup class="ref"><a href="#r1">1</a></sup>, which suits the cache.»</p>
        </section><h2 id="binary-search">«3 Binary search»</h2><p>«Each step halves the range.»</p>
        <section id="discussion"><h2>«4 Discussion»</h2><p>«The gain vanishes for tables that fit
        the cache, and doubles for those that do not.»</p><p>«We did not measure writes.»</p>
        </section></article><section id="discussion-board" class="comments"><div class="comment">
        <a href="/u/1">reader</a> Has anyone tried this on spinning disks?</div></section>
        <footer>Published by a learned society</footer>""",
    "news": """<title>Ferry returns after repairs | Harbour Post</title>
        <cookie-banner><p>We store small files on your device.</p><button>Agree</button>
        </cookie-banner><div class="topbar"><a href="/">Harbour Post</a> <a href="/in">Log in</a>
        </div><div class="page"><div class="story"><h1><span class="headline">«Ferry returns after
        repairs»</span></h1><p>«The island ferry sailed again at <relative-time>noon</relative-time>,
        then made two more crossings before dark.»</p>
        <ins class="adsbygoogle ad">Winter tyres at half price</ins>
        <p>«Engineers had replaced a cracked shaft.» <span class="advert">Fly south for less</span>
        «The work took nine days, which is three fewer than the yard had feared.»</p>
        <blockquote><p>«She runs more quietly than she ever did.»</p></blockquote>
        <script src=/js/>track("story")</script>
        <div class="newsletter-signup"><p>Get the morning letter.</p><input></div></div>
        <div class="most-popular"><h3>Most read</h3><ul><li><a href="/1">Storm closes the pier</a>
        <li><a href="/2">A new baker in town</a></ul></div></div>
        <div class="site-footer">All stories belong to their writers.</div>""",
    "manual": """<title>Reading files</title><div class="wy-grid"><nav class="side"><ul>
        <li><a href="a">Install</a><li><a href="b">Reading files</a></ul></nav><section>
        <div role="navigation"><a href="/">Docs</a> / Reading files</div><div role="main">
        <section id="reading-files"><h1>«Reading files»</h1><p>«Call <code class="literal">
        <span class="pre">read()</span></code> with a path. It returns every row of the file.»</p>
        <div class="highlight"><pre>«<span class="n">rows</span> = read(path)
        <span class="comment"># all of them</span>»</pre></div>
        <section id="header-rows"><h2>«Header rows»</h2><p>«The first row names the columns unless
        you say otherwise.»</p></section><section id="search-paths"><h2>«Search paths»</h2>
        <p>«A relative path is looked for in the current folder first.»</p></section></section>
        </div><footer><a href="a">Previous</a> <p>Built with a static generator.</p></footer>
        </section></div>""",
    "encyclopedia": """<title>Tide mill - The Open Almanac</title><div id="head" class="noprint">
        <a href="/in">Log in</a></div><div id="content" role="main">
        <h1 id="firstHeading"><span class="page-title">«Tide mill»</span></h1><div id="bodyContent">
        <p>«A <b>tide mill</b> is a <a href="/mill">water mill</a> that is driven by the fall of the
        tide from a pond that the flood has filled.»</p><div id="toc" class="toc"><h2>Contents</h2>
        <ul><li><a href="#h">History</a><li><a href="#p">In popular culture</a></ul></div>
        <h2><span class="headline" id="History">«History»</span></h2><p>«The oldest that has been
        dug up was built by monks, whose oak timbers still lie in the mud.»</p>
        <h2><span class="headline" id="In_popular_culture">«In popular culture»</span></h2>
        <ul><li>«A novel of the last century is set in one.»</ul></div></div>
        <div id="footer" role="contentinfo"><ul><li>This page was last edited a while ago.</ul>
        </div>""",
    "homemade": """<title>My plum jam</title><center><a href="i.htm">Index</a> |
        <a href="g.htm">Guestbook</a></center><table><tr><td width=120><a href="a.htm">Apples</a><br>
        <a href="p.htm">Pears</a><td><h1>«My plum jam»</h1><p><font class=body>«Stone two pounds of
        plums and simmer them with a cup of water until the skins are soft.»<p>«Add the sugar, boil
        hard for ten minutes, and pour into warm jars.»</table>
        <center><a href="mailto:cook">Write to me</a></center>""",
}


def get_labelled_page(name: str) -> tuple[str, str]:
    """Return a page's HTML without annotation markers, and its expected article text."""
    annotated_html = ANNOTATED_PAGES[name]
    article = re.sub(
        "<[^>]*>", "", " ".join(re.findall("«(.*?)»", annotated_html, re.DOTALL))
    )
    return re.sub("[«»]", "", annotated_html), " ".join(html.unescape(article).split())
