"""A knowledge graph of employee knowledge, competencies and position eligibility."""
