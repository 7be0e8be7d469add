WITH sites(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
words(word) AS (
    SELECT unnest(['casino', 'poker', 'bets', 'betting', 'pills', 'viagra', 'adult', 'porn', 'xxx', 'ads', 'adserver', 'spam'])
),
patterns(pattern, regex) AS (
    SELECT word, '(^|[^a-z0-9])' || word || '($|[^a-z0-9])' FROM words
    UNION ALL
    VALUES ('/wp-login.php', '/wp-login\.php($|[^a-z0-9])'), ('/checkout/', '/checkout/'),
           ('?*add-to-cart=', '\?.*add-to-cart='), ('/download/*.exe', '/download/.*\.exe($|[^a-z0-9])')
),
split AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part,
           translate(part['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part['path'] AS path
    FROM pages
),
matched AS (
    SELECT page_id, host, path,
           (SELECT arg_max({'rule': site || prefix, 'verdict': verdict}, length(site || prefix)) FROM sites
            WHERE (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)) AS by_site,
           (SELECT arg_max(pattern, (length(pattern), pattern)) FROM patterns
            WHERE regexp_matches(host || path || part.query, regex, 'is')) AS by_pattern
    FROM split
)
SELECT page_id, host, path, by_site.rule AS rule,
       coalesce(by_site.verdict, if(by_pattern IS NULL, 'allow', 'block')) AS verdict,
       if(by_site IS NULL, by_pattern, NULL) AS pattern
FROM matched
