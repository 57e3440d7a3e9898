-- One url per search, category and page.
WITH by_category AS (
    SELECT *, unnest(if(site = 'portal_c', [''], list_distinct(categories))) AS category
    FROM search_specs
    WHERE site = 'portal_c' OR site IN ('portal_a', 'portal_b') AND page_size IS NOT NULL
), by_page AS (
    SELECT *, unnest(generate_series(1, page_count))::INTEGER AS page_no FROM by_category
)
SELECT search_id, category, page_no, site, base_url || CASE site
    WHEN 'portal_a' THEN format('&category={}&rent_type=2&limit={}&page={}', category, page_size, page_no)
    WHEN 'portal_b' THEN format('&realestatetype={}&pagesize={}&pagenumber={}', category, page_size, page_no)
    ELSE format('&cp={}', page_no) END AS url
FROM by_page
