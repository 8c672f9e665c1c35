"""tillflow: point-of-sale electronic invoicing, reports and document lifecycle as Spark jobs."""
