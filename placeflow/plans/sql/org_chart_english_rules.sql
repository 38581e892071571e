-- uses: org_chart_nodes
SELECT mapping_id, node_no, category FROM org_chart_nodes
