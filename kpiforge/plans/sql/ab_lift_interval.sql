WITH
@checkout_test
SELECT lift, lift - half_width AS ci_low, lift + half_width AS ci_high, lift / p_control AS relative_lift
FROM t CROSS JOIN n_tail
