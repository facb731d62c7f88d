"""REST API integration: authenticated CRM requests made from Spark tasks."""
