"""Domain pipelines: sales and stock, banking, travel, publishing and
contacts, class attendance, grades and cards, and table maintenance."""
