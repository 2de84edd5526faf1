"""DataFrame -> DataFrame operators over the record log and the tables around it."""
