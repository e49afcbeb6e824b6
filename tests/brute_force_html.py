"""A brute-force page reader on the standard library HTML parser, used as the
expected side of the element feature tests."""

from html.parser import HTMLParser


class PageReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = []
        self.scripts = []
        self._in_script = None
        self._title = None
        self.title_text = None
        self._title_parts = None

    def handle_starttag(self, tag, attrs):
        d = {}
        for k, v in attrs:
            d[k] = "" if v is None else v
        self.elements.append((tag, d))
        if tag == "script":
            self._in_script = []
            self.scripts.append(self._in_script)
        if tag == "title" and self._title is None:
            self._title = True
            self._title_parts = []

    def handle_startendtag(self, tag, attrs):
        d = {}
        for k, v in attrs:
            d[k] = "" if v is None else v
        self.elements.append((tag, d))
        if tag == "script":
            self.scripts.append([])

    def handle_endtag(self, tag):
        if tag == "script":
            self._in_script = None
        if tag == "title" and self._title_parts is not None and self.title_text is None:
            self.title_text = "".join(self._title_parts)
            self._title_parts = None

    def handle_data(self, data):
        if self._in_script is not None:
            self._in_script.append(data)
        if self._title_parts is not None:
            self._title_parts.append(data)

    def handle_comment(self, data):
        if self._title_parts is not None:
            self._title_parts = None
            self.title_text = ""


def read_page(html):
    r = PageReader()
    r.feed(html)
    r.close()
    return r
