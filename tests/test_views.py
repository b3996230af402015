import pytest

from deskflow.operators import filters, rankings, views
from tests.oracle import assert_matches_sql


def test_filters_with_parameters(spark, sf01, odd):
    from deskflow.tables import read_tables

    for root in (sf01, odd):
        t = read_tables(spark, root)
        assert_matches_sql(filters.filter_tickets(t["tickets"], status="Open", priority="High"), root,
                           filters.FILTER_TICKETS_OPEN_HIGH_SQL)
        assert_matches_sql(filters.filter_projects(t["projects"], status="Ongoing", text="print")
                           .select("id", "name", "status"), root, filters.FILTER_PROJECTS_ONGOING_PRINT_SQL)
        # More parameters never add rows.
        wide = filters.filter_tickets(t["tickets"], status="Open").count()
        assert filters.filter_tickets(t["tickets"], status="Open", priority="High").count() <= wide


# list_tickets with mine, a status filter and a search, as SQL.
LIST_MINE_SQL = """
WITH v AS (SELECT u.id, r.name IN ('admin','it_staff') AS staff
           FROM users u JOIN roles r ON r.id = u.role_id WHERE u.is_active),
m AS (SELECT * FROM tickets WHERE status = 'Open'
      AND (translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%e%'
           OR translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%e%'
           OR translate(ticket_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%e%')),
p AS (SELECT v.id AS viewer_id, m.*,
             ROW_NUMBER() OVER (PARTITION BY v.id ORDER BY m.created_at DESC NULLS LAST, m.id DESC) AS pos
      FROM v JOIN m ON (v.staff AND m.assigned_to = v.id) OR (NOT v.staff AND m.requester_id = v.id))
SELECT p.viewer_id, CAST(p.pos AS INTEGER) AS pos, p.id AS ticket_id, p.ticket_number, p.title, p.status,
       p.priority, c.name AS category_name, d.name AS department_name, r.full_name AS requester_name,
       a.full_name AS assignee_name
FROM p LEFT JOIN ticket_categories c ON c.id = p.category_id
LEFT JOIN departments d ON d.id = p.department_id
LEFT JOIN users r ON r.id = p.requester_id LEFT JOIN users a ON a.id = p.assigned_to
WHERE p.pos <= 3
"""


def test_list_tickets_mine_filtered(spark, sf01, odd):
    from deskflow.tables import read_tables

    for root in (sf01, odd):
        df = rankings.list_tickets(read_tables(spark, root), k=3, mine=True, status="Open", text="E")
        assert_matches_sql(df, root, LIST_MINE_SQL)


VISIBLE_MINE_SQL = """
WITH v AS (SELECT u.id, r.name IN ('admin','it_staff') AS staff
           FROM users u JOIN roles r ON r.id = u.role_id WHERE u.is_active)
SELECT v.id AS viewer_id, tk.id AS ticket_id
FROM v JOIN tickets tk ON (v.staff AND tk.assigned_to = v.id) OR (NOT v.staff AND tk.requester_id = v.id)
"""


def test_dossier_audiences(spark, odd):
    from deskflow.tables import read_tables

    t = read_tables(spark, odd)
    sql = views.TICKET_DOSSIERS_SQL.replace(
        "JOIN roles r ON r.id = u.role_id\n  GROUP BY cm.ticket_id",
        "JOIN roles r ON r.id = u.role_id\n  WHERE NOT cm.is_internal\n  GROUP BY cm.ticket_id")
    assert sql != views.TICKET_DOSSIERS_SQL
    assert_matches_sql(views.ticket_dossiers(t, "requester"), odd, sql)
    printed = views.ticket_dossiers(t, "print").collect()
    requester = {r.id: r.comments for r in views.ticket_dossiers(t, "requester").collect()}
    assert all(r.activity == [] and r.comments == requester[r.id] for r in printed)
