SELECT DISTINCT page_id, url, nullif(regexp_extract(url, '/lot/detail/([0-9]+)/', 1), '') AS id
FROM crawl_pages
WHERE kind = 'detail'
