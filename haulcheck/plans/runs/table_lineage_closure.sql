-- Transitive lineage of lake targets over request edges, fewest hops.
WITH RECURSIVE r AS (SELECT DISTINCT notebook_params AS p FROM job_requests),
edges AS (
    SELECT DISTINCT src, dst FROM (
        SELECT p['inputDbTable'] AS src, p['targetDatabase'] || '.' || p['targetDbTable'] AS dst
        FROM r WHERE p['inputQueryOrTableFlag'] = 'table'
        UNION ALL
        SELECT p['src'], p['targetDatabase'] || '.' || p['targetDbTable'] FROM r
        UNION ALL
        SELECT p['tgt'], p['targetDatabase'] || '.' || p['targetDbTable'] FROM r)
    WHERE src IS NOT NULL AND dst IS NOT NULL
), walk(target, upstream, hops) AS (
    SELECT dst, src, 1 FROM edges
    UNION
    SELECT w.target, e.src, w.hops + 1 FROM walk w JOIN edges e ON e.dst = w.upstream
    WHERE w.hops < (SELECT count(*) FROM edges)
)
SELECT target, upstream, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY target, upstream
