"""Vocabularies and the named status sets the reports use.

Stored text is never checked, so every set is compared exactly: 'open' or
'Closed ' (trailing space) are outside every set below.
"""

# Ticket statuses, priorities, project and task statuses, role names.
TICKET_STATUSES = (
    "New", "Open", "Pending", "In Progress", "Waiting for User", "Resolved", "Closed", "Cancelled",
)
PRIORITIES = ("Low", "Medium", "High", "Urgent")
PROJECT_STATUSES = ("Planned", "Ongoing", "On Hold", "Completed", "Cancelled")
TASK_STATUSES = ("Pending", "In Progress", "Completed", "Cancelled")
STAFF_ROLES = ("admin", "it_staff")

# LIVE: everything but Closed and Cancelled (Resolved is live).
NOT_LIVE = ("Closed", "Cancelled")
# UNRESOLVED: everything but Resolved, Closed and Cancelled.
RESOLVED_OR_ENDED = ("Resolved", "Closed", "Cancelled")
WORKING = ("New", "Open", "In Progress")
WAITING = ("Pending", "Waiting for User")
DONE = ("Resolved", "Closed")

# Display order of priorities on the dashboards, most urgent first.
PRIORITY_RANK = ("Urgent", "High", "Medium", "Low")
