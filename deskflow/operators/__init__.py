"""DataFrame operators over a helpdesk table set (see ``deskflow.tables.Tables``)."""
