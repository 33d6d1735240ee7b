"""Download plans: the date windows used to request events from the service."""
