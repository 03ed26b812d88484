SELECT m.id AS menu_id, m.parent_id, (m.parent_id IS NULL OR p.id IS NULL) AS is_root,
       COALESCE((SELECT list(k.id ORDER BY k."order", k.id) FROM menus k WHERE k.parent_id = m.id),
                CAST([] AS BIGINT[])) AS children
FROM menus m LEFT JOIN menus p ON p.id = m.parent_id
