"""Data mining: person record linkage, the code hierarchy, code networks and frequent itemsets."""
