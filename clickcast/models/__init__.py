"""Decision trees and logistic models: fitting, scoring, tuning and inspection."""
