WITH RECURSIVE walk(root_id, menu_id, depth) AS (
    SELECT id, id, 0 FROM menus WHERE parent_id IS NULL
    UNION ALL
    SELECT w.root_id, m.id, w.depth + 1 FROM walk w JOIN menus m ON m.parent_id = w.menu_id
)
SELECT root_id, menu_id, CAST(depth AS INTEGER) AS depth FROM walk
