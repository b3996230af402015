"""deskflow: helpdesk and project-tracking analytics on Apache Spark.

Reports, role-scoped views, change application and streaming feeds over a
helpdesk's tables (tickets, comments, activity, notifications, projects,
tasks, users), written as DataFrame and Structured Streaming jobs.
"""

from deskflow.tables import TABLE_NAMES, Tables, read_tables

__all__ = ["TABLE_NAMES", "Tables", "read_tables"]
