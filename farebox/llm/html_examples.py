"""Labelled example pages for training the text extractor.

All content is invented. In a page, ``main`` marks an element whose texts belong to the
article and ``rest`` an element inside it whose texts do not. Text outside all elements belongs
to the article. ``{p}`` stands for a paragraph, ``{s}`` for a short sentence, ``{w}`` for a word or
two and ``{t}`` for a line of terms.
"""

FILLER = {
    "p": "The river rose in the night, and by the morning the lower road was under water. "
         "Nobody in the village had seen it so high before, although the old maps mark the "
         "same fields as marsh. The mill stood dry on its stone feet.",
    "s": "Rain is expected again on Friday.",
    "w": "More news",
    "t": "Eggs | flour | milk | a little salt | butter for the pan | sugar | lemons",
}
MENU = "<ul><li><a>{w}</a></li><li><a>{w}</a></li><li><a>{w}</a></li></ul>"
PAGES = [
    "<body><nav>" + MENU + "</nav><div class='ad'>{s}</div><article main><h1>{s}</h1><p>{p}</p>"
    "<p>{w}.</p><p>{p}</p></article><footer>{w} {s}</footer></body>",
    "<body><header><h1>{w}</h1>" + MENU + "</header><div class='content'><div class='post' main>"
    "<h2>{s}</h2><p>{p}</p><blockquote>{s}</blockquote><ul><li>{s}</li><li>{w}</li></ul><p>{s}</p>"
    "</div><div class='comments'><h3>{w}</h3><div><p>{p}</p></div><p>{s}</p></div></div>"
    "<div class='sidebar'>{s}" + MENU + "</div><div id='footer'><p>{s}</p></div></body>",
    "<body><div class='cookie notice'><p>{p}</p><button>{w}</button></div><div class='menu'>" + MENU +
    "</div><main main><h1>{w}</h1><p>{p}</p><div class='advert' rest><p>{s}</p></div><p>{p}</p>"
    "<table><tr><td>{w}</td><td>{w}</td></tr></table></main><aside><h2>{w}</h2><p>{p}</p></aside>"
    "<form><label>{w}</label><p>{s}</p><button>{w}</button></form></body>",
    "<body><div id='page'><div id='header'>{w}</div><div id='main' main><h1>{s}</h1><div>{p}</div>"
    "<div>{s}</div><div><p>{p}</p></div><form rest><p>{s}</p></form></div><div class='related'>"
    "<h3>{w}</h3>" + MENU + "<p>{s}</p></div><div class='banner promo'>{s}</div>"
    "<section class='comments'><p>{p}</p><p>{s}</p></section></div></body>",
    "<body><div>" + MENU + "</div><div main><h1>{s}</h1><p>{p}</p><p>{p}</p><p>{s}</p></div>"
    "<div><a>{w}</a> <a>{w}</a></div></body>",
    "<body><article main><header rest>{w}</header><h1>{s}</h1><section><h2>{w}</h2><p>{p}</p>"
    "<figure><figcaption>{s}</figcaption></figure></section><p>{s}</p><aside rest><p>{p}</p></aside>"
    "<nav rest>" + MENU + "</nav><footer rest><p>{s}</p></footer><div class='comment' rest><p>{p}</p>"
    "</div><div class='newsletter' rest><p>{s}</p></div></article></body>",
    "<body main><p>{p} {p}</p></body>",
    "<body main><p>{p}<br>{s}</p></body>",
    "<body main><p>{p}</p><p>{s}</p></body>",
    "<body><nav>" + MENU + "</nav><div class='ad'>{s}</div><article main><h1>{w}</h1><p>{t}</p>"
    "<p>{w}</p><p>{t} {t} {t}</p><p>{s}</p><p>{t}</p></article><footer>{w} {s}</footer></body>",
    "<body><div><a>{w}</a><a>{w}</a></div><div main><p>{p}</p><p>{w}.</p><p>{w}</p></div>"
    "<form><label>{w}</label><p>{s}</p></form></body>",
    "<body><div>{w}</div><div main><h1>{w}</h1><p>{p}</p><p>{t}</p><p>{s}</p></div>"
    "<div class='footer'>{s}</div></body>",
    "<div main>{p}</div>",
    "<body><div main><p>{p}</p><p>{s}</p></div></body>",
    "<body><div main><div><p>{p}</p><p>{w}</p></div><div>{p}</div></div><div><a>{w}</a></div></body>",
    "<body><section main><h2>{w}</h2><p>{t}</p><p>{t} {t} {t}</p></section><aside><p>{t}</p>"
    "</aside></body>",
    # Texts without an article around them.
    "{p}",
    "{s}",
    "{p}<br>{s}<br>{p}",
    "<body main>{p}</body>",
    "<body main>{p}<br><br>{p}<br>{s}</body>",
    "<body main><p>{p}</p></body>",
    "<p main>{p}</p>",
    "<body main><p>{p}</p><p>{s}</p></body>",
    "<body main><pre>{p}</pre></body>",
    "<pre main>{t} {t}</pre>",
    "<body main><h1>{w}</h1><p>{p}</p></body>",
    # Readers' comments inside the article's element.
    "<main main><h1>{w}</h1><p>{p}</p><section class='comments' rest><h3>{w}</h3><p>{p}</p><p>{s}</p>"
    "</section></main>",
    "<body><article main><h1>{s}</h1><p>{p}</p><p>{s}</p><section class='comments' rest><p>{p}</p>"
    "</section><ul class='comments' rest><li><p>{p}</p></li><li>{s}</li></ul></article></body>",
    "<main main><h1>{w}</h1><div class='notice' rest>{p}</div><p>{p}</p><div class='ad' rest>{p}</div>"
    "<p>{s}</p></main>",
    # Names that say nothing: a whole page called after its sidebar, a paragraph on shares.
    "<body class='sidebar header'><nav>" + MENU + "</nav><article class='comment tags' main><h1 "
    "class='head'>{s}</h1><p>{p}</p><p class='share'>{p}</p><p class='notice'>{p}</p></article>"
    "<div class='sidebar'><p>{s}</p></div><footer>{s}</footer></body>",
    "<html class='search'><body class='widget'><div class='menu'>" + MENU + "</div><main class='foot' "
    "main><h2 class='banner'>{s}</h2><p class='comment'>{p}</p><p>{s}</p><p class='rating'>{p}</p>"
    "</main><div class='comments'><p>{p}</p><p>{s}</p></div></body></html>",
]
