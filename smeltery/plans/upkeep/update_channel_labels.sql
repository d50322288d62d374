-- uses: current_lines
SELECT lower(trim(l.channel, ' ')) AS channel, count(*) AS line_items,
    count(*) FILTER (l.channel <> lower(trim(l.channel, ' '))) AS updated_lines, sum(line_total) AS revenue
FROM current_lines l
GROUP BY 1
