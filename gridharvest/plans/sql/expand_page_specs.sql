SELECT DISTINCT manifest_pos, unnest(generate_series(ends[1], ends[-1])) AS page_no, pdf_path FROM (${page_chunks})
