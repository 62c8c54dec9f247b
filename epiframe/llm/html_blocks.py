"""Web pages as a sequence of text blocks, and practice pages to learn from.

A block is the text between two block-level tags, with the open elements above
it (tag names, and words of classes and ids that name page furniture). Scripts,
styles and everything else that never shows as text are left out. Unclosed and
stray tags are tolerated, and the time stays in proportion to the page's length.

Sites name the container of their main text as they like, so names that aren't
known furniture say nothing. Nor do names of an element that holds nearly
the whole page, such as a body of class ``has-sidebar``.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

HIDDEN = set("script style noscript template svg iframe object textarea select".split())
OPENING = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
REST = re.compile(r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PARTS = re.compile(r"[a-z]+")

BLOCK_TAGS = set("""address article aside blockquote body caption dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol
    p pre section summary table tbody td tfoot th thead title tr ul""".split())
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
#: Its tags may be left out, and all that belongs in it is void or hidden by itself.
HEAD = "head"
#: Elements that end when a sibling of the same kind begins.
SELF_ENDING = {"p", "li", "td", "th", "tr", "dt", "dd"}

#: Words in classes and ids that name page furniture.
FURNITURE = set("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disclaimer disqus footer form gdpr header
    language languages legal login masthead menu modal nav navbar navigation navbox newsletter
    notice pager pagination popup promo promoted recommended related replies reply respond search
    share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar
    trending widget widgets""".split())

#: Words that menus, notices, adverts and footers are full of, and other text isn't.
FURNITURE_WORDS = """© accept account advertisement careers click comments cookies copyright faq
    imprint login logout menu newsletter policy privacy related reply reserved rights share
    sitemap sponsored subscribe terms trending tweet""".split()

#: Levels of open elements that describe a block.
LEVELS = 16


def find_tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """(start, end, whether it closes, tag name, attributes) of all tags in order. A
    comment, or a hidden element with all it holds, comes as one tag without a name."""
    at, quoted = html.find("<"), True
    while at >= 0:
        found = OPENING.match(html, at)
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            end = end + 3 if end >= 0 else len(html)
            yield at, end, False, "", ""
        elif found or html[at + 1:at + 2] in ("!", "?", "/"):
            start = found.end() if found else at + 1
            # where quotes run on to the end of the page, tags end at the next bracket
            whole = REST.match(html, start) if quoted and found else None
            quoted = quoted and not (found and whole is None)
            end = whole.end() if whole else html.find(">", start) + 1
            if not end:
                return
            tag, rest = (found[2].lower(), html[start:end - 1]) if found else ("", "")
            closes = bool(found and found[1])
            if not closes and (tag == "title" or tag in HIDDEN
                               and not (tag == "svg" and rest.endswith("/"))):
                # an open title ends with the head
                close = re.compile(rf"</{tag}\s*>" + r"|(?=</head\s*>)" * (tag == "title"), re.I)
                last = close.search(html, end)
                end, tag = last.end() if last else len(html), ""
            yield at, end, closes, tag, rest
        else:
            end = at + 1
        at = html.find("<", end)


def split_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters inside links) of every block in page order."""
    found, parts = [], []
    elements: list[tuple[str, list[str], int]] = []  # tag, names, place of the element above
    stack: list[int] = []
    open_tags: Counter[str] = Counter()
    linked = at = 0

    def end_block():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((stack[-1] if stack else -1, text, linked))
        parts.clear()
        linked = 0

    def add(raw: str):
        nonlocal linked
        text = unescape(raw)
        parts.append(text)
        if open_tags["a"] and any(elements[i][0] == "a" for i in stack[-3:]):
            linked += len(text)

    def close(tag: str):
        while elements[i := stack.pop()][0] != tag:
            open_tags[elements[i][0]] -= 1
        open_tags[tag] -= 1

    for start, end, closes, tag, rest in find_tags(html):
        if start > at:
            add(html[at:start])
        at = end
        if tag in BLOCK_TAGS:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if not tag or tag == HEAD or tag in VOID_TAGS:
            continue
        if closes:
            if open_tags[tag]:
                close(tag)
            continue
        if tag in SELF_ENDING and stack and elements[stack[-1]][0] == tag:
            close(tag)
        names = [word for name in NAMES.findall(rest)
                 for word in NAME_PARTS.findall("".join(name).lower()) if word in FURNITURE]
        elements.append((tag, names, stack[-1] if stack else -1))
        stack.append(len(elements) - 1)
        open_tags[tag] += 1
    add(html[at:])
    end_block()

    holds = [0] * len(elements)
    for place, text, _ in found:
        if place >= 0:
            holds[place] += len(text)
    for place in reversed(range(len(elements))):
        if elements[place][2] >= 0:
            holds[elements[place][2]] += holds[place]
    most = 0.9 * sum(len(text) for _, text, _ in found)

    def path(place: int) -> tuple[str, ...]:
        names: list[str] = []
        for _ in range(LEVELS):
            if place < 0:
                break
            tag, words, above = elements[place]
            names += [tag, *(f".{word}" for word in words if holds[place] <= most)]
            place = above
        return tuple(names)

    return [(path(place), text, linked) for place, text, linked in found]


#: Openings of page furniture, and whether it mostly holds links.
OTHER = [("<nav>", True), ('<div class="{menu}">', True), ('<ul class="{navigation}">', True),
         ("<header>", False), ('<div class="site-{header}">', False), ('<div id="{banner}">', False),
         ('<div class="{notice}">', False), ('<div class="{cookie}-bar">', False),
         ('<section class="{newsletter}">', False), ('<div class="{ad}">', False),
         ('<aside class="{sponsored}">', False), ("<aside>", True), ('<div class="{related}">', True),
         ("<form>", False), ('<div class="{signup}"><form>', False), ("<footer>", True),
         ('<div class="site-{footer}">', False)]
COMMENTS = ['<div class="{comments}">', '<section id="{comments}">', '<ol class="{comment}-list">',
            '<div id="{disqus}">']
MARK = "\u0001"


def practice_page(draw: random.Random) -> str:
    """A made-up page whose main text is marked with ``MARK``. Names of containers are
    mostly invented, so text, links and place have to decide."""
    furniture = sorted(FURNITURE)

    def word() -> str:
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyzéöñ", k=draw.randint(1, 10)))

    def sentence(longest: int, furnished: float = 0.02) -> str:
        words = [draw.choice(FURNITURE_WORDS) if draw.random() < furnished else word()
                 for _ in range(draw.randint(1, longest))]
        return " ".join(words).capitalize() + draw.choice([".", ".", "!", "", "***"])

    def closing(opened: str) -> str:
        return "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opened)))

    def invented() -> str:
        name = "-".join(word() for _ in range(draw.randint(1, 3)))
        return draw.choice(["<div>", f'<div class="{name}">', f'<div id="{name}">',
                            f'<section class="{name}">', f'<div class="{name} {word()}">'])

    def other(opened: str, links: bool) -> str:
        swapped = draw.choice(furniture) if draw.random() < 0.6 else None
        opened = re.sub(r"\{(\w+)\}", lambda name: swapped or name[1], opened)
        if draw.random() < 0.2:  # without a name only its words tell
            opened = invented()
            furnished = 0.7
            links = links or draw.random() < 0.5
        else:
            furnished = draw.choice([0, 0, 0.5])
        links = links and draw.random() < 0.9
        items = []
        for _ in range(draw.randint(1, 8 if links else 4)):
            text = sentence(4 if links else 30 if furnished < 0.7 else 10, furnished)
            if furnished == 0.7:
                text = f"{draw.choice(FURNITURE_WORDS)} {text}"
            text = f'<a href="/x">{text}</a>' if links else text
            items.append(draw.choice([f"<li>{text}</li>", f"<p>{text}</p>", f"<div>{text}</div>",
                                      text if len(items) == 0 else f"<span>{text}</span>"]))
        inside = "".join(items)
        if links:
            inside = (re.sub("</?(li|p|div|span)>", draw.choice([" ", "<br>"]), inside)
                      if draw.random() < 0.25 else f"<ul>{inside}</ul>")
        return opened + inside + closing(opened)

    def rights() -> str:
        text = f"© {draw.randint(1999, 2030)} {sentence(4)}" + draw.choice(
            [" All rights reserved.", "", ""])
        return draw.choice([f"<p>{text}</p>", f"<div>{text}</div>", f"<footer>{text}</footer>"])

    plain = draw.choice(["p", "p", "p", "div"])

    def paragraph() -> str:
        # an article may speak like its surroundings now and then
        text = MARK + sentence(draw.choice([3, 20, 90]), 0.5 if draw.random() < 0.1 else 0.02)
        return draw.choice([f"<{plain}>{text}</{plain}>"] * 7 + [
            f"<p>{text}", f"<p><b>{text}<br>", f"<h2>{text}</h2>", f"<ul><li>{text}</li></ul>",
            f"<blockquote>{text}</blockquote>", f"<div><p>{text}</p></div>", f"<pre>{text}</pre>",
            f'<p>{text} <a href="/y">{sentence(3)}</a> {sentence(20)}</p>',
            f"<table><tr><td>{text}</td></tr></table>"])

    def some(chance: float) -> list[str]:
        return [other(*draw.choice(OTHER)) for _ in range(6) if draw.random() < chance]

    opened = draw.choice(["<article>", "<main>", "<main><article>", invented(), invented(),
                          invented() + invented(), ""])
    heading = f"<h1>{MARK}{sentence(12)}</h1>" if draw.random() < 0.8 else ""
    inside = [heading] if draw.random() < 0.8 else []
    before = some(0.35) + ([] if inside else [heading])
    for _ in range(draw.randint(1, 14)):
        inside.append(paragraph())
        if draw.random() < 0.08:
            inside += some(0.2)
    after = some(0.35)
    if draw.random() < 0.5:
        after.insert(draw.randint(0, len(after)), rights())
    if draw.random() < 0.3:
        thread = re.sub(r"[{}]", "", draw.choice(COMMENTS))
        said = "".join(f"<div><p>{sentence(40)}</p></div>" for _ in range(draw.randint(1, 4)))
        after.insert(0, thread + said + closing(thread))
    around = "".join(invented() for _ in range(draw.choice([0, 0, 1, 3])))
    return "<html><head><title>x</title></head><body>" + around + "".join(before + [opened, *inside, closing(opened), *after]
                                       ) + closing(around) + "</body></html>"
