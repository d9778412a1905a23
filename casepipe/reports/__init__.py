"""The eight refined-zone reports and anonymized case counts for publication."""
