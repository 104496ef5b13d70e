from ridgeway.llm.url_filter import filter_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def slow_rule(url):
    """Host, path and the longest fitting rule, by plain string steps."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:end], rest[end:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = []
    for rule in RULES:
        site, _, below = rule.partition("/")
        if ("." + host).endswith("." + site) and path.startswith("/" + below):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_rules_and_models(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?x://y", "http://example.com/en/", "http://com", "http://com/", "http://xcom/a#b"]
    urls += [f"https://s{i}.net/{p}/{i}" for i in range(60) for p in ("es", "fr")] + [f"https://s{i}.com/good/{i}" for i in range(90)]
    urls += ["https://a.org/es/5", "https://a.org/good/5", "https://a.org/good/5"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = slow_rule(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict in ("allow", "block") and (rule is None or rows[i].verdict == RULES[rule])
    assert rows[len(urls) - 3].score < rows[len(urls) - 2].score
    assert filter_urls(pages.limit(0)).collect() == []
