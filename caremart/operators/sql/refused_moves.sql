WITH RECURSIVE up(menu_id, new_parent_id, steps) AS (
    SELECT id, id, 0 FROM menus
    UNION
    SELECT m.parent_id, up.new_parent_id, up.steps + 1
    FROM up JOIN menus m ON m.id = up.menu_id JOIN menus p ON p.id = m.parent_id
    WHERE up.steps < (SELECT COUNT(*) FROM menus)
)
SELECT menu_id, new_parent_id, MIN(steps) AS steps FROM up GROUP BY menu_id, new_parent_id
