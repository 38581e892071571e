-- uses: current_chart_nodes
SELECT mapping_id, node_no, organization_id, depth, text, note, category FROM current_chart_nodes
